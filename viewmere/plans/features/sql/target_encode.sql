-- uses: user_categories
SELECT user_id,
       max(share) FILTER (position = 1) AS subscription_type_mean,
       max(share) FILTER (position = 2) AS country_mean,
       max(share) FILTER (position = 3) AS gender_mean
FROM (
    SELECT *, if(level IS NULL, NULL, avg(is_active::INTEGER) OVER (PARTITION BY position, level)) AS share
    FROM user_categories
)
GROUP BY user_id
