WITH log_rows AS (
    SELECT 'watch_history' AS table_name, user_id, movie_id, true AS has_title FROM watch_history
    UNION ALL SELECT 'reviews', user_id, movie_id, true FROM reviews
    UNION ALL SELECT 'recommendation_logs', user_id, movie_id, true FROM recommendation_logs
    UNION ALL SELECT 'search_logs', user_id, NULL, false FROM search_logs
),
dimension_rows AS (
    SELECT 'users' AS table_name, user_id AS id, line_no FROM users
    UNION ALL SELECT 'movies', movie_id, line_no FROM movies
),
fates AS (
    SELECT table_name,
           CASE WHEN id IS NULL THEN 'null_key'
                WHEN row_number() OVER (PARTITION BY table_name, id ORDER BY line_no) > 1 THEN 'duplicate'
                ELSE 'kept' END AS fate
    FROM dimension_rows
    UNION ALL
    SELECT table_name,
           CASE WHEN user_id IS NULL OR (has_title AND movie_id IS NULL) THEN 'null_key'
                WHEN user_id IN (SELECT user_id FROM users)
                 AND (NOT has_title OR movie_id IN (SELECT movie_id FROM movies)) THEN 'kept'
                ELSE 'orphan' END
    FROM log_rows
)
SELECT table_name,
       count(fate) AS rows_in,
       count(*) FILTER (fate = 'null_key') AS null_key_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_key_rows,
       count(*) FILTER (fate = 'orphan') AS orphan_rows,
       count(*) FILTER (fate = 'kept') AS rows_out
FROM unnest(['users', 'movies', 'watch_history', 'reviews', 'search_logs', 'recommendation_logs']) t(table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
