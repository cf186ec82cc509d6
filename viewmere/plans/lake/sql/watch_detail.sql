-- uses: clean_watches, clean_users, clean_movies
SELECT session_id, user_id, movie_id, watch_date, watch_duration, subscription_type, country, title, m.genre,
       min(watch_date) OVER (PARTITION BY user_id) AS first_watch
FROM clean_watches JOIN clean_users USING (user_id) JOIN clean_movies m USING (movie_id)
