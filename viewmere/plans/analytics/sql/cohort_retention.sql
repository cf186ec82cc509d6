-- uses: clean_watches
WITH months AS (
    SELECT user_id, date_trunc('month', watch_date)::DATE AS month,
           min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM clean_watches
    WHERE watch_date < TIMESTAMP '2026-01-01'
),
cohorts AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM months GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS month_offset, cohort_size,
       count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention_rate
FROM months JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
