-- uses: gold_user_retention
SELECT subscription_type, count(*) AS user_count, avg(retention_score) AS avg_retention_score,
       row_number() OVER (ORDER BY round(avg(retention_score), 9) DESC, subscription_type) AS place
FROM gold_user_retention
GROUP BY subscription_type
