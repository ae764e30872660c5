-- Row and column counts of the raw tables and the feature table.
SELECT 'user_profiles' AS table_name, COUNT(*) AS row_count, 14 AS column_count FROM user_profiles
UNION ALL SELECT 'card_transactions', COUNT(*), 12 FROM card_transactions
UNION ALL SELECT 'hospital_visits', COUNT(*), 11 FROM hospital_visits
UNION ALL SELECT 'feature_table', COUNT(*), 19 FROM user_profiles
