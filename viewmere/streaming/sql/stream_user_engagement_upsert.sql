-- uses: gold_user_engagement
SELECT user_id, total_watches, total_duration, avg_duration, completed_watches, engagement_score
FROM gold_user_engagement
