-- uses: user_categories
SELECT user_id,
       max(code) FILTER (position = 1) AS subscription_type_code,
       max(code) FILTER (position = 2) AS country_code,
       max(code) FILTER (position = 3) AS gender_code
FROM (
    SELECT *, if(level IS NULL, -1, dense_rank() OVER (PARTITION BY position ORDER BY level NULLS LAST) - 1)::INTEGER
               AS code
    FROM user_categories
)
GROUP BY user_id
