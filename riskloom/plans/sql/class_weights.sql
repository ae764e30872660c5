-- Inverse-frequency class weights of the user labels (null label counts as 0).
WITH labelled AS (
  SELECT CAST(CASE WHEN is_fraud_risk THEN 1 ELSE 0 END AS INTEGER) AS label FROM user_profiles
), counted AS (
  SELECT label, COUNT(*) AS users FROM labelled GROUP BY label
)
SELECT label, users,
       CAST(SUM(users) OVER () AS DOUBLE) / (COUNT(*) OVER () * users) AS weight
FROM counted
