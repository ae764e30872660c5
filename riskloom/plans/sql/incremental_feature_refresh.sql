-- The refreshed feature table equals the feature table over all rows.
WITH t AS (
  SELECT user_id,
         CAST(CAST(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) AS total_spent,
         COUNT(transaction_id) AS txn_count,
         CAST(SUM(CAST(is_fraud AS BIGINT)) AS BIGINT) AS fraud_flags
  FROM card_transactions WHERE user_id IS NOT NULL GROUP BY user_id
), v AS (
  SELECT user_id,
         CAST(CAST(SUM(CAST(CASE WHEN isnan(hospital_cost) THEN NULL ELSE hospital_cost END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) AS total_hospital_cost,
         COUNT(*) AS visit_count
  FROM hospital_visits WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT u.user_id,
       CASE WHEN u.annual_income IS NULL OR isnan(u.annual_income) THEN 0.0 ELSE u.annual_income END AS annual_income,
       COALESCE(u.is_fraud_risk, false) AS is_fraud_risk,
       COALESCE(t.total_spent, 0.0) AS total_spent,
       COALESCE(t.txn_count, 0) AS txn_count,
       COALESCE(t.fraud_flags, 0) AS fraud_flags,
       COALESCE(v.total_hospital_cost, 0.0) AS total_hospital_cost,
       COALESCE(v.visit_count, 0) AS visit_count
FROM user_profiles u LEFT JOIN t ON u.user_id = t.user_id LEFT JOIN v ON u.user_id = v.user_id
