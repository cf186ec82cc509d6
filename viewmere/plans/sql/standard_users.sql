-- All account rows under layer names, with an upper-case country and a plausible age.
-- uses: raw_users
SELECT * EXCLUDE (subscription_plan, subscription_start_date)
         REPLACE (upper(country) AS country, CASE WHEN age BETWEEN 13 AND 100 THEN age END AS age),
       subscription_plan AS subscription_type,
       subscription_start_date::TIMESTAMP AS join_date
FROM raw_users
