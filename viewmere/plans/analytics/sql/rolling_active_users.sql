-- uses: clean_watches
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS activity_day
)
SELECT activity_day,
       count(DISTINCT user_id) FILTER (watch_date::DATE = activity_day) AS daily_users,
       count(DISTINCT user_id) FILTER (watch_date::DATE >= activity_day - 6) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users,
       daily_users / greatest(monthly_users, 1) AS stickiness
FROM calendar LEFT JOIN clean_watches ON watch_date::DATE BETWEEN activity_day - 29 AND activity_day
GROUP BY activity_day
