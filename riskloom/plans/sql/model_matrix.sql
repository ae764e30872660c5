-- Numeric model matrix: text columns replaced by their rank among the column's distinct texts.
WITH features AS (
  SELECT u.user_id,
       COALESCE(u.full_name, '0') AS full_name,
       COALESCE(u.email, '0') AS email,
       COALESCE(u.phone_no, '0') AS phone_no,
       COALESCE(u.account_number, '0') AS account_number,
       COALESCE(u.tax_number, '0') AS tax_number,
       u.date_of_birth,
       u.address,
       COALESCE(u.segment, '0') AS segment,
       COALESCE(u.employment_status, '0') AS employment_status,
       COALESCE(u.credit_score, 0) AS credit_score,
       u.signup_at,
       CASE WHEN u.annual_income IS NULL OR isnan(u.annual_income) THEN 0.0 ELSE u.annual_income END AS annual_income,
       COALESCE(u.is_fraud_risk, false) AS is_fraud_risk,
       COALESCE(t.total_spent, 0.0) AS total_spent,
       COALESCE(t.txn_count, 0) AS txn_count,
       COALESCE(t.fraud_flags, 0) AS fraud_flags,
       COALESCE(v.total_hospital_cost, 0.0) AS total_hospital_cost,
       COALESCE(v.visit_count, 0) AS visit_count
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
),
texts AS (
  SELECT *,
         CASE WHEN address IS NULL THEN 'nan'
              ELSE '{' || COALESCE(address.street, 'null') || ', ' || COALESCE(address.city, 'null') || ', '
                   || COALESCE(address.postal_code, 'null') || '}' END AS address_text
  FROM features
)
SELECT user_id,
       CAST(CASE WHEN is_fraud_risk THEN 1 ELSE 0 END AS INTEGER) AS label,
       CAST(dense_rank() OVER (ORDER BY full_name) - 1 AS BIGINT) AS full_name,
       CAST(dense_rank() OVER (ORDER BY email) - 1 AS BIGINT) AS email,
       CAST(dense_rank() OVER (ORDER BY phone_no) - 1 AS BIGINT) AS phone_no,
       CAST(dense_rank() OVER (ORDER BY account_number) - 1 AS BIGINT) AS account_number,
       CAST(dense_rank() OVER (ORDER BY tax_number) - 1 AS BIGINT) AS tax_number,
       CAST(dense_rank() OVER (ORDER BY date_of_birth NULLS LAST) - 1 AS BIGINT) AS date_of_birth,
       CAST(dense_rank() OVER (ORDER BY address_text) - 1 AS BIGINT) AS address,
       CAST(dense_rank() OVER (ORDER BY segment) - 1 AS BIGINT) AS segment,
       CAST(dense_rank() OVER (ORDER BY employment_status) - 1 AS BIGINT) AS employment_status,
       credit_score,
       CAST(dense_rank() OVER (ORDER BY signup_at NULLS LAST) - 1 AS BIGINT) AS signup_at,
       annual_income, total_spent, txn_count, fraud_flags, total_hospital_cost, visit_count
FROM texts
