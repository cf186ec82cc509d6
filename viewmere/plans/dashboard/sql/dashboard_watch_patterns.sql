-- uses: clean_watches, clean_users
WITH bars(chart, label, watches, metric_value) AS (
    SELECT 'duration_by_subscription', subscription_type, count(*), avg(watch_duration)
    FROM clean_watches JOIN clean_users USING (user_id) GROUP BY ALL
    UNION ALL SELECT 'top_genres', genre, count(*), count(*) FROM clean_watches GROUP BY ALL
    UNION ALL SELECT 'top_genre_completion', genre, count(*), avg(completed) FROM clean_watches GROUP BY ALL
    UNION ALL SELECT 'watches_by_hour', strftime(watch_date, '%H'), count(*), count(*) FROM clean_watches GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY chart ORDER BY if(chart LIKE 'top%', metric_value, 0) DESC, label) AS place
FROM bars
WHERE label IS NOT NULL
QUALIFY chart NOT LIKE 'top%' OR place <= 10
