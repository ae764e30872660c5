-- Keyword audit of the column names of the three raw tables.
SELECT DISTINCT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
       keyword IS NOT NULL AS is_sensitive, keyword
FROM (
  SELECT table_name, column_name, ordinal_position,
         CASE WHEN contains(lower(column_name), 'id') THEN 'id'
              WHEN contains(lower(column_name), 'card') THEN 'card'
              WHEN contains(lower(column_name), 'account') THEN 'account'
              WHEN contains(lower(column_name), 'ssn') THEN 'ssn'
              WHEN contains(lower(column_name), 'record') THEN 'record'
              WHEN contains(lower(column_name), 'phone') THEN 'phone'
              WHEN contains(lower(column_name), 'email') THEN 'email'
         END AS keyword
  FROM information_schema.columns
  WHERE table_name IN ('user_profiles', 'card_transactions', 'hospital_visits')
)
