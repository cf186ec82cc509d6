-- uses: raw_watches, clean_users, clean_movies
SELECT session_id, w.user_id, w.movie_id, watch_date, watch_duration_minutes AS watch_duration,
       CASE WHEN u.user_id IS NOT NULL AND m.movie_id IS NOT NULL
            THEN coalesce(watch_duration_minutes >= duration * 0.9::DOUBLE, false)::INTEGER END AS completed,
       CASE WHEN w.user_id IS NULL OR w.movie_id IS NULL THEN 'null_key'
            WHEN u.user_id IS NULL THEN 'unknown_user'
            WHEN m.movie_id IS NULL THEN 'unknown_movie'
            ELSE 'silver' END AS outcome
FROM raw_watches w
LEFT JOIN clean_users u ON u.user_id = w.user_id
LEFT JOIN clean_movies m ON m.movie_id = w.movie_id
