-- uses: source_cells
WITH parents AS (
    SELECT 'user_id' AS column_name, user_id AS value, true AS known FROM users
    UNION SELECT 'movie_id', movie_id, true FROM movies
)
SELECT table_name, column_name, count(row_no) AS total_rows, count(row_no) - count(value) AS null_rows,
       count(value) FILTER (known IS NULL) AS orphan_rows,
       count(DISTINCT value) FILTER (known IS NULL) AS orphan_values
FROM source_cells LEFT JOIN parents USING (column_name, value)
WHERE table_name NOT IN ('users', 'movies') AND column_name IN ('user_id', 'movie_id')
GROUP BY table_name, column_name
