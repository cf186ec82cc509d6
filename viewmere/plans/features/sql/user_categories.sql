-- One row per user and categorical column, with the column's position among the three.
-- uses: clean_users
SELECT user_id, join_date, is_active,
       unnest([1, 2, 3]) AS position,
       unnest(['subscription_type', 'country', 'gender']) AS column_name,
       unnest([subscription_type, country, gender]) AS level
FROM clean_users
