WITH labels(chart, label) AS (
    SELECT 'subscription_mix', subscription_plan FROM users
    UNION ALL SELECT 'top_countries', upper(country) FROM users
    UNION ALL SELECT 'join_timeline', strftime(subscription_start_date, '%Y-%m-%d') FROM users
)
SELECT chart, label, count(*) AS user_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY chart) AS percentage,
       row_number() OVER (PARTITION BY chart ORDER BY if(chart = 'join_timeline', 0, count(*)) DESC, label) AS place
FROM labels
WHERE label IS NOT NULL
GROUP BY chart, label
QUALIFY chart != 'top_countries' OR place <= 10
