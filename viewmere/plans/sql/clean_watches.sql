-- The plays of known users and titles, with the title's genre and the completion flag.
-- uses: raw_watches, clean_movies
SELECT w.* RENAME (watch_duration_minutes AS watch_duration),
       m.genre,
       coalesce(w.watch_duration_minutes >= m.duration * 0.9::DOUBLE, false)::INTEGER AS completed
FROM raw_watches w JOIN clean_movies m ON w.movie_id = m.movie_id
WHERE w.user_id IN (SELECT user_id FROM users)
