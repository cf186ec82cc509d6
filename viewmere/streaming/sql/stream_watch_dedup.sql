-- uses: raw_watches
SELECT session_id, user_id, movie_id, watch_date, watch_duration_minutes AS watch_duration
FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM raw_watches)
