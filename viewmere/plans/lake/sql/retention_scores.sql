-- Every user's retention KPIs, with the score before clipping, now and for a back-dated run.
-- uses: clean_users, clean_watches
WITH spans AS (
    SELECT user_id, coalesce(subscription_type, 'unknown') AS plan, join_date,
           min(watch_date) AS first_watch, max(watch_date) AS last_watch, count(watch_date) AS total_watches
    FROM clean_users LEFT JOIN clean_watches USING (user_id)
    GROUP BY ALL
),
dated AS (SELECT *, unnest([DATE '2026-01-01', DATE '2025-01-01']) AS as_of_date FROM spans),
days AS (
    SELECT *,
           coalesce(floor((epoch_us(first_watch) - epoch_us(join_date)) / 864e8), 0)::BIGINT AS days_to_first_watch,
           coalesce(floor((epoch_us(last_watch) - epoch_us(first_watch)) / 864e8), 0)::BIGINT AS span,
           floor((epoch_us(as_of_date::TIMESTAMP) - epoch_us(last_watch)) / 864e8) AS ago,
           if(span > 0, total_watches * 30 / span, 0) AS frequency
    FROM dated
)
SELECT as_of_date, user_id, first_watch, last_watch, days_to_first_watch,
       span AS days_between_watches, frequency AS watch_frequency, coalesce(ago <= 30, false) AS is_active,
       plan AS subscription_type, join_date, total_watches,
       0.4 * if(ago IS NOT NULL AND max(ago) OVER run > 0, 1 - ago / max(ago) OVER run, 0)
       + 0.3 * if(max(frequency) OVER run > 0, frequency / max(frequency) OVER run, 0)
       + 0.3 * if(max(span) OVER run > 0, span / max(span) OVER run, 0) AS raw_score
FROM days
WINDOW run AS (PARTITION BY as_of_date)
