-- uses: clean_watches
SELECT watch_date::DATE AS watch_day, count(*) AS watches, count(DISTINCT user_id) AS viewers,
       coalesce(sum(watch_duration), 0) AS total_minutes,
       count(*) FILTER (load_date >= DATE '2025-12-01') AS added_watches
FROM clean_watches
WHERE watch_date IS NOT NULL
GROUP BY watch_day
