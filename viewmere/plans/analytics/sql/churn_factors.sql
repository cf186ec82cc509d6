-- uses: clean_users, clean_watches
WITH profiles AS (
    SELECT user_id, is_active, subscription_type, country, primary_device, age, count(session_id) AS plays
    FROM clean_users LEFT JOIN clean_watches USING (user_id)
    WHERE is_active IS NOT NULL
    GROUP BY ALL
),
levels AS (
    SELECT is_active,
           unnest(['plan', 'country', 'device', 'age', 'watches']) AS factor,
           unnest([
               subscription_type, country, primary_device, (floor(age / 10) * 10)::INTEGER::VARCHAR,
               CASE WHEN plays = 0 THEN '0' WHEN plays <= 9 THEN '1-9' WHEN plays <= 99 THEN '10-99' ELSE '100+' END
           ]) AS level
    FROM profiles
)
SELECT factor, coalesce(level, 'unknown') AS factor_level,
       count(*) AS user_count, count(*) FILTER (NOT is_active) AS churned_users,
       churned_users / user_count AS churn_rate,
       churn_rate / (SELECT nullif(avg((NOT is_active)::INTEGER), 0) FROM profiles) AS lift
FROM levels
GROUP BY factor, factor_level
