-- Fact rows without a known user.
SELECT 'card_transactions' AS table_name,
       COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE f.user_id IS NULL) AS null_user_rows,
       COUNT(*) FILTER (WHERE f.user_id IS NOT NULL AND u.user_id IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.user_id) FILTER (WHERE f.user_id IS NOT NULL AND u.user_id IS NULL) AS orphan_users,
       COUNT(*) FILTER (WHERE f.user_id IS NOT NULL AND u.user_id IS NOT NULL) AS kept_rows
FROM card_transactions f LEFT JOIN (SELECT DISTINCT user_id FROM user_profiles) u ON f.user_id = u.user_id
UNION ALL
SELECT 'hospital_visits' AS table_name,
       COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE f.user_id IS NULL) AS null_user_rows,
       COUNT(*) FILTER (WHERE f.user_id IS NOT NULL AND u.user_id IS NULL) AS orphan_rows,
       COUNT(DISTINCT f.user_id) FILTER (WHERE f.user_id IS NOT NULL AND u.user_id IS NULL) AS orphan_users,
       COUNT(*) FILTER (WHERE f.user_id IS NOT NULL AND u.user_id IS NOT NULL) AS kept_rows
FROM hospital_visits f LEFT JOIN (SELECT DISTINCT user_id FROM user_profiles) u ON f.user_id = u.user_id
