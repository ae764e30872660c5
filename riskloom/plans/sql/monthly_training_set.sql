-- Measures of each user as known at the start of each month, and whether fraud was flagged in it.
WITH months AS (
  SELECT CAST(m AS DATE) AS cutoff FROM range(DATE '2025-02-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)
), spent AS (
  SELECT u.user_id, m.cutoff,
         SUM(CAST(CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END AS DECIMAL(38, 6))) AS total_spent,
         COUNT(t.transaction_id) AS txn_count,
         CAST(SUM(t.is_fraud) AS BIGINT) AS fraud_flags
  FROM user_profiles u CROSS JOIN months m
  JOIN card_transactions t ON t.user_id = u.user_id AND t.ingested_at < CAST(m.cutoff AS TIMESTAMP)
  GROUP BY 1, 2
), treated AS (
  SELECT u.user_id, m.cutoff,
         SUM(CAST(CASE WHEN isnan(v.hospital_cost) THEN NULL ELSE v.hospital_cost END AS DECIMAL(38, 6))) AS total_hospital_cost,
         COUNT(*) AS visit_count
  FROM user_profiles u CROSS JOIN months m
  JOIN hospital_visits v ON v.user_id = u.user_id AND v.admitted_at < CAST(m.cutoff AS TIMESTAMP)
  GROUP BY 1, 2
), flagged AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', txn_at) AS DATE) AS cutoff FROM card_transactions WHERE is_fraud = 1
)
SELECT u.user_id, m.cutoff,
       COALESCE(CAST(CAST(s.total_spent AS VARCHAR) AS DOUBLE), 0.0) AS total_spent,
       COALESCE(s.txn_count, 0) AS txn_count,
       COALESCE(s.fraud_flags, 0) AS fraud_flags,
       COALESCE(CAST(CAST(v.total_hospital_cost AS VARCHAR) AS DOUBLE), 0.0) AS total_hospital_cost,
       COALESCE(v.visit_count, 0) AS visit_count,
       f.user_id IS NOT NULL AS flagged_in_month
FROM user_profiles u CROSS JOIN months m
LEFT JOIN spent s ON s.user_id = u.user_id AND s.cutoff = m.cutoff
LEFT JOIN treated v ON v.user_id = u.user_id AND v.cutoff = m.cutoff
LEFT JOIN flagged f ON f.user_id = u.user_id AND f.cutoff = m.cutoff
