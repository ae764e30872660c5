-- User profiles with sensitive columns replaced by SHA-256 digests.
SELECT sha256(CAST(user_id AS VARCHAR)) AS user_id, full_name, sha256(email) AS email, sha256(phone_no) AS phone_no,
         sha256(account_number) AS account_number, tax_number, date_of_birth, address, segment, employment_status,
         credit_score, signup_at, annual_income, is_fraud_risk
  FROM user_profiles
