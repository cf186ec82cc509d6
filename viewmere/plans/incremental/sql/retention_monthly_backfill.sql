-- uses: clean_users, clean_watches
WITH months AS (
    SELECT unnest(generate_series(DATE '2024-02-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE AS as_of_date
),
spans AS (
    SELECT as_of_date, user_id, count(*) AS plays,
           floor((epoch_us(max(watch_date)) - epoch_us(min(watch_date))) / 864e8) AS span,
           floor((epoch_us(as_of_date::TIMESTAMP) - epoch_us(max(watch_date))) / 864e8) AS ago,
           if(span > 0, plays * 30 / span, 0) AS frequency
    FROM months JOIN clean_watches ON watch_date < as_of_date AND load_date < as_of_date
    GROUP BY as_of_date, user_id
),
scored AS (
    SELECT *, least(1, greatest(0,
               0.4 * if(max(ago) OVER run > 0, 1 - ago / max(ago) OVER run, 0)
               + 0.3 * if(max(frequency) OVER run > 0, frequency / max(frequency) OVER run, 0)
               + 0.3 * if(max(span) OVER run > 0, span / max(span) OVER run, 0))) AS score
    FROM spans
    WINDOW run AS (PARTITION BY as_of_date)
)
SELECT as_of_date, count(user_id) AS users_with_watches, count(*) FILTER (ago <= 30) AS active_users,
       coalesce(sum(score), 0) / (SELECT nullif(count(*), 0) FROM clean_users) AS avg_retention_score,
       coalesce(sum(span), 0) / (SELECT nullif(count(*), 0) FROM clean_users) AS avg_days_between_watches,
       count(*) FILTER (round(score, 9) > 0.7) AS high_retention_users
FROM months LEFT JOIN scored USING (as_of_date)
GROUP BY as_of_date
