-- Transactions that fail a validation rule, with the first failing rule.
SELECT * FROM (
  SELECT t.*,
         CASE WHEN t.transaction_id IS NULL THEN 'missing_transaction_id'
              WHEN t.user_id IS NULL THEN 'missing_user'
              WHEN u.user_id IS NULL THEN 'unknown_user'
              WHEN t.amount IS NULL OR isnan(t.amount) THEN 'missing_amount'
              WHEN t.is_fraud IS NULL THEN 'missing_flag'
         END AS reason
  FROM card_transactions t LEFT JOIN (SELECT DISTINCT user_id FROM user_profiles) u ON t.user_id = u.user_id
) WHERE reason IS NOT NULL
