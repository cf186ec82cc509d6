-- uses: raw_users, raw_movies, raw_watches, raw_reviews
WITH cells(table_name, column_name, line_no, record_id, observed) AS (
    SELECT 'users', 'age', line_no, user_id, age FROM raw_users
    UNION ALL SELECT 'movies', 'release_year', line_no, movie_id, release_year FROM raw_movies
    UNION ALL SELECT 'movies', 'duration_minutes', line_no, movie_id, duration_minutes FROM raw_movies
    UNION ALL SELECT 'watch_history', 'watch_duration_minutes', NULL, session_id, watch_duration_minutes
              FROM raw_watches
    UNION ALL SELECT 'reviews', 'rating', NULL, review_id, rating FROM raw_reviews
)
SELECT *, (observed - avg(observed) OVER w) / nullif(stddev_samp(observed) OVER w, 0) AS z_score
FROM cells
WINDOW w AS (PARTITION BY table_name, column_name)
QUALIFY abs(z_score) > 3
