-- Each patient's card spending and fraud flags in the 30 days before and after every hospital visit.
WITH visits AS (
  SELECT DISTINCT visit_id, user_id, admitted_at FROM hospital_visits
), near AS (
  SELECT v.visit_id, t.txn_at < v.admitted_at AS earlier, t.transaction_id, t.is_fraud,
         CAST(CASE WHEN isnan(t.amount) THEN NULL ELSE t.amount END AS DECIMAL(38, 6)) AS amount
  FROM visits v JOIN card_transactions t ON t.user_id = v.user_id
   AND t.txn_at >= v.admitted_at - INTERVAL 720 HOUR AND t.txn_at < v.admitted_at + INTERVAL 720 HOUR
)
SELECT v.visit_id, v.user_id, v.admitted_at,
       COALESCE(CAST(CAST(SUM(n.amount) FILTER (n.earlier) AS VARCHAR) AS DOUBLE), 0.0) AS spent_before,
       COALESCE(CAST(CAST(SUM(n.amount) FILTER (NOT n.earlier) AS VARCHAR) AS DOUBLE), 0.0) AS spent_after,
       COUNT(n.transaction_id) FILTER (n.earlier) AS txns_before,
       COUNT(n.transaction_id) FILTER (NOT n.earlier) AS txns_after,
       CAST(COALESCE(SUM(n.is_fraud) FILTER (n.earlier), 0) AS BIGINT) AS flags_before,
       CAST(COALESCE(SUM(n.is_fraud) FILTER (NOT n.earlier), 0) AS BIGINT) AS flags_after
FROM visits v LEFT JOIN near n ON n.visit_id = v.visit_id
GROUP BY v.visit_id, v.user_id, v.admitted_at
