-- uses: gold_user_engagement, gold_content_performance, gold_user_retention
SELECT 'avg_engagement_score' AS metric, avg(engagement_score) AS metric_value FROM gold_user_engagement
UNION ALL SELECT 'highly_engaged_pct', 100 * avg((round(engagement_score, 9) > 0.7)::INTEGER) FROM gold_user_engagement
UNION ALL SELECT 'avg_content_rating', avg(avg_rating) FROM gold_content_performance
UNION ALL SELECT 'avg_completion_pct', 100 * avg(completion_rate) FROM gold_content_performance
UNION ALL SELECT 'avg_retention_score', avg(retention_score) FROM gold_user_retention
UNION ALL SELECT 'active_users_pct', 100 * avg(is_active::INTEGER) FROM gold_user_retention
