-- First arrival of each transaction id, plus each later arrival more than 30 days after the last kept one.
WITH RECURSIVE facts AS (
  SELECT * FROM card_transactions WHERE transaction_id IS NOT NULL
), kept(transaction_id, ingested_at) AS (
  SELECT transaction_id, MIN(ingested_at) FROM facts GROUP BY transaction_id
  UNION ALL
  SELECT k.transaction_id,
         (SELECT MIN(f.ingested_at) FROM facts f
          WHERE f.transaction_id = k.transaction_id AND f.ingested_at > k.ingested_at + INTERVAL 30 DAY)
  FROM kept k
  WHERE k.ingested_at IS NOT NULL
)
SELECT * EXCLUDE (_rn) FROM (
  SELECT f.*,
         row_number() OVER (
             PARTITION BY f.transaction_id, f.ingested_at
             ORDER BY CASE WHEN isnan(f.amount) THEN NULL ELSE f.amount END DESC NULLS LAST, isnan(f.amount) DESC NULLS LAST,
                      f.user_id DESC NULLS LAST, f.txn_at DESC NULLS LAST, f.currency DESC NULLS LAST, f.is_fraud DESC NULLS LAST,
                      f.merchant DESC NULLS LAST, f.merchant_category DESC NULLS LAST, f.channel DESC NULLS LAST,
                      f.card_number DESC NULLS LAST, f.description DESC NULLS LAST) AS _rn
  FROM facts f
  JOIN kept k ON f.transaction_id = k.transaction_id AND f.ingested_at = k.ingested_at
) WHERE _rn = 1
