-- uses: clean_watches
WITH months AS (
    SELECT DISTINCT user_id, date_trunc('month', watch_date)::DATE AS month_start,
           min(month_start) OVER (PARTITION BY user_id) AS first_month
    FROM clean_watches
    WHERE watch_date < TIMESTAMP '2026-01-01'
),
months_after AS (SELECT user_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_here FROM months)
SELECT month_start,
       count(first_month) AS viewers,
       count(*) FILTER (first_month = month_start) AS new_viewers,
       count(first_month) FILTER (was_here) AS retained_viewers,
       count(*) FILTER (first_month < month_start AND was_here IS NULL) AS returning_viewers,
       count(*) FILTER (first_month IS NULL) AS lapsed_viewers
FROM months FULL JOIN months_after USING (user_id, month_start)
WHERE month_start < DATE '2026-01-01'
GROUP BY month_start
