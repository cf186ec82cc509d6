-- The true figures that the reach sketches estimate.
-- uses: clean_watches
SELECT movie_id, period_label, count(*) AS watches, count(DISTINCT user_id) AS viewers
FROM (
    SELECT *, unnest([strftime(watch_date, '%Y-%m'), strftime(watch_date, '%Y'), 'all']) AS period_label
    FROM clean_watches
    WHERE watch_date IS NOT NULL
)
GROUP BY movie_id, period_label
