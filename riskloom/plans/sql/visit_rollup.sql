-- Per-user hospital cost and visit count; costs summed exactly as decimals, NaN as null.
SELECT user_id,
       COALESCE(CAST(CAST(SUM(CAST(CASE WHEN isnan(hospital_cost) THEN NULL ELSE hospital_cost END AS DECIMAL(38, 6))) AS VARCHAR) AS DOUBLE), 0.0) AS total_hospital_cost,
       COUNT(*) AS visit_count
FROM hospital_visits
WHERE user_id IS NOT NULL
GROUP BY user_id
