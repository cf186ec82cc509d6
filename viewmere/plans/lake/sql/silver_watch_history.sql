-- uses: clean_watches
SELECT session_id, user_id, movie_id, watch_date, watch_duration, completed FROM clean_watches
