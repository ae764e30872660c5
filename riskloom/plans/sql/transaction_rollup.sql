-- Per-user transaction totals; amounts summed exactly as decimals, NaN as null.
SELECT user_id,
       COALESCE(CAST(CAST(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE), 0.0) AS total_spent,
       COUNT(transaction_id) AS txn_count,
       CAST(COALESCE(SUM(CAST(is_fraud AS BIGINT)), 0) AS BIGINT) AS fraud_flags
FROM card_transactions
WHERE user_id IS NOT NULL
GROUP BY user_id
