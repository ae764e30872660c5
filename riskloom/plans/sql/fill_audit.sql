-- Values the zero fill invents, per feature-table column.
WITH unfilled AS (
  SELECT u.*, t.total_spent, t.txn_count, t.fraud_flags, v.total_hospital_cost, v.visit_count
  FROM user_profiles u
  LEFT JOIN (
  SELECT user_id,
         CAST(CAST(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) AS total_spent,
         COUNT(transaction_id) AS txn_count,
         CAST(SUM(CAST(is_fraud AS BIGINT)) AS BIGINT) AS fraud_flags
  FROM card_transactions WHERE user_id IS NOT NULL GROUP BY user_id
  ) t ON u.user_id = t.user_id
  LEFT JOIN (
  SELECT user_id,
         CAST(CAST(SUM(CAST(CASE WHEN isnan(hospital_cost) THEN NULL ELSE hospital_cost END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) AS total_hospital_cost,
         COUNT(*) AS visit_count
  FROM hospital_visits WHERE user_id IS NOT NULL GROUP BY user_id
  ) v ON u.user_id = v.user_id
)
SELECT 'full_name' AS column_name, COUNT(*) FILTER (WHERE full_name IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'email' AS column_name, COUNT(*) FILTER (WHERE email IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'phone_no' AS column_name, COUNT(*) FILTER (WHERE phone_no IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'account_number' AS column_name, COUNT(*) FILTER (WHERE account_number IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'tax_number' AS column_name, COUNT(*) FILTER (WHERE tax_number IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'segment' AS column_name, COUNT(*) FILTER (WHERE segment IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'employment_status' AS column_name, COUNT(*) FILTER (WHERE employment_status IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'credit_score' AS column_name, COUNT(*) FILTER (WHERE credit_score IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'annual_income' AS column_name, COUNT(*) FILTER (WHERE annual_income IS NULL OR isnan(annual_income)) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'is_fraud_risk' AS column_name, COUNT(*) FILTER (WHERE is_fraud_risk IS NULL) AS filled_rows, 'false' AS fill_value FROM unfilled
UNION ALL
SELECT 'total_spent' AS column_name, COUNT(*) FILTER (WHERE total_spent IS NULL OR isnan(total_spent)) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'txn_count' AS column_name, COUNT(*) FILTER (WHERE txn_count IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'fraud_flags' AS column_name, COUNT(*) FILTER (WHERE fraud_flags IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'total_hospital_cost' AS column_name, COUNT(*) FILTER (WHERE total_hospital_cost IS NULL OR isnan(total_hospital_cost)) AS filled_rows, '0' AS fill_value FROM unfilled
UNION ALL
SELECT 'visit_count' AS column_name, COUNT(*) FILTER (WHERE visit_count IS NULL) AS filled_rows, '0' AS fill_value FROM unfilled
