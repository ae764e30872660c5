-- Encoding dictionary of the categorical profile columns: rank of each text in code-point order.
WITH texts AS (
  SELECT 'segment' AS column_name, COALESCE(segment, 'nan') AS value_text FROM user_profiles
  UNION ALL
  SELECT 'employment_status', COALESCE(employment_status, 'nan') FROM user_profiles
  UNION ALL
  SELECT 'is_fraud_risk', CASE WHEN is_fraud_risk THEN 'True' WHEN NOT is_fraud_risk THEN 'False' ELSE 'nan' END FROM user_profiles
), counted AS (
  SELECT column_name, value_text, COUNT(*) AS row_count FROM texts GROUP BY column_name, value_text
)
SELECT column_name, value_text,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value_text) - 1 AS BIGINT) AS code,
       row_count
FROM counted
