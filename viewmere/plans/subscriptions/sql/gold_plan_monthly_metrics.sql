-- uses: subscription_history_build, clean_watches
WITH moves AS (
    SELECT month::DATE AS month_start,
           subscription_type,
           count(*) FILTER (valid_from < month AND coalesce(valid_to >= month, true)) AS opening_subscribers,
           count(*) FILTER (date_trunc('month', valid_from) = month) AS gained,
           count(*) FILTER (date_trunc('month', valid_to) = month AND end_reason = 'cancel') AS cancelled,
           count(*) FILTER (date_trunc('month', valid_to) = month AND end_reason = 'change') AS switched_out
    FROM subscription_history_build, range(TIMESTAMP '2024-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) m(month)
    GROUP BY ALL
),
viewing AS (
    SELECT date_trunc('month', watch_date)::DATE AS month_start,
           subscription_type,
           count(*) AS plays,
           count(DISTINCT w.user_id) AS people
    FROM clean_watches w
    JOIN subscription_history_build p
      ON w.user_id = p.user_id AND watch_date >= valid_from AND coalesce(watch_date < valid_to, true)
    GROUP BY ALL
)
SELECT moves.*,
       opening_subscribers + gained - cancelled - switched_out AS closing_subscribers,
       cancelled / nullif(opening_subscribers + gained, 0) AS churn_rate,
       coalesce(plays, 0) AS watches,
       coalesce(people, 0) AS viewers
FROM moves LEFT JOIN viewing USING (month_start, subscription_type)
