-- Feature table built on masked tables, linked by hashed user ids.
WITH mu AS (
  SELECT sha256(CAST(user_id AS VARCHAR)) AS user_id, full_name, sha256(email) AS email, sha256(phone_no) AS phone_no,
         sha256(account_number) AS account_number, tax_number, date_of_birth, address, segment, employment_status,
         credit_score, signup_at, annual_income, is_fraud_risk
  FROM user_profiles
), mt AS (
  SELECT sha256(transaction_id) AS transaction_id, sha256(CAST(user_id AS VARCHAR)) AS user_id, txn_at, ingested_at, amount,
         currency, is_fraud, merchant, merchant_category, channel, sha256(card_number) AS card_number, description
  FROM card_transactions
), mv AS (
  SELECT sha256(CAST(visit_id AS VARCHAR)) AS visit_id, sha256(CAST(user_id AS VARCHAR)) AS user_id, visit_date, admitted_at,
         sha256(provider) AS provider, department, diagnosis_codes, hospital_cost, sha256(record_number) AS record_number,
         insurance_covered, notes
  FROM hospital_visits
),
features AS (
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
  FROM mu u
  LEFT JOIN (
  SELECT user_id,
         CAST(CAST(SUM(CAST(CASE WHEN isnan(amount) THEN NULL ELSE amount END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) AS total_spent,
         COUNT(transaction_id) AS txn_count,
         CAST(SUM(CAST(is_fraud AS BIGINT)) AS BIGINT) AS fraud_flags
  FROM mt WHERE user_id IS NOT NULL GROUP BY user_id
  ) t ON u.user_id = t.user_id
  LEFT JOIN (
  SELECT user_id,
         CAST(CAST(SUM(CAST(CASE WHEN isnan(hospital_cost) THEN NULL ELSE hospital_cost END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE) AS total_hospital_cost,
         COUNT(*) AS visit_count
  FROM mv WHERE user_id IS NOT NULL GROUP BY user_id
  ) v ON u.user_id = v.user_id
)
SELECT user_id, email, phone_no, account_number, annual_income, is_fraud_risk, total_spent, txn_count, fraud_flags, total_hospital_cost, visit_count FROM features
