-- uses: clean_watches
SELECT date_trunc('hour', watch_date) AS hour_start, coalesce(genre, 'unknown') AS genre, count(*) AS watches,
       coalesce(sum(watch_duration), 0) AS total_minutes, count(*) FILTER (completed = 1) AS completed_watches
FROM clean_watches
WHERE watch_date IS NOT NULL
GROUP BY 1, 2
