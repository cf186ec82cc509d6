-- uses: clean_users, clean_watches
WITH per_user AS (
    SELECT user_id,
           count(session_id) AS total_watches,
           coalesce(sum(watch_duration), 0) AS total_duration,
           coalesce(avg(watch_duration), 0) AS avg_duration,
           count(*) FILTER (completed = 1) AS completed_watches,
           country, age, subscription_type
    FROM clean_users LEFT JOIN clean_watches USING (user_id)
    GROUP BY ALL
)
SELECT *,
       0.3 * if(max(total_watches) OVER () > 0, total_watches / max(total_watches) OVER (), 0)
       + 0.4 * (completed_watches / greatest(total_watches, 1))
       + 0.3 * if(max(avg_duration) OVER () > 0, avg_duration / max(avg_duration) OVER (), 0) AS engagement_score
FROM per_user
