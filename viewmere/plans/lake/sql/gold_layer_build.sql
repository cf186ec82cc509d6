-- uses: gold_user_engagement, gold_content_performance, gold_recommendation_kpis, gold_user_retention
SELECT * FROM (
    SELECT count(*) AS total_users, avg(engagement_score) AS avg_engagement_score,
           count(*) FILTER (round(engagement_score, 9) > 0.7) AS highly_engaged_users,
           avg(total_watches) AS avg_watches_per_user
    FROM gold_user_engagement
) POSITIONAL JOIN (
    SELECT count(*) AS total_movies, avg(avg_duration) AS avg_watch_duration,
           count(*) FILTER (round(engagement_score, 9) > 0.7) AS top_performing_count,
           avg(completion_rate) AS avg_completion_rate
    FROM gold_content_performance
) POSITIONAL JOIN (
    SELECT coalesce(sum(times_recommended), 0)::BIGINT AS total_recommendations,
           avg(click_through_rate) AS avg_click_through_rate,
           count(*) FILTER (round(click_through_rate, 9) > 0.3) AS high_ctr_content_count
    FROM gold_recommendation_kpis
) POSITIONAL JOIN (
    SELECT count(*) FILTER (is_active) AS active_users, avg(retention_score) AS avg_retention_score,
           avg(days_between_watches) AS avg_days_between_watches,
           count(*) FILTER (round(retention_score, 9) > 0.7) AS high_retention_users
    FROM gold_user_retention
)
