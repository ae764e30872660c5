-- Latest delivered version of each transaction.
SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC, CASE WHEN isnan(amount) THEN NULL ELSE amount END DESC NULLS LAST, isnan(amount) DESC NULLS LAST,
                 user_id DESC NULLS LAST, txn_at DESC NULLS LAST, currency DESC NULLS LAST, is_fraud DESC NULLS LAST,
                 merchant DESC NULLS LAST, merchant_category DESC NULLS LAST, channel DESC NULLS LAST,
                 card_number DESC NULLS LAST, description DESC NULLS LAST) AS _rn
    FROM card_transactions WHERE transaction_id IS NOT NULL) WHERE _rn = 1
