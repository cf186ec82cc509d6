-- Every data cell of the six sources as text. Each column also has one empty cell without a row_no, so that
-- the columns of an empty table are still listed.
-- uses: raw_users, raw_movies, raw_watches, raw_reviews, raw_recommendations
WITH source_rows(table_name, row_no, load_date, content) AS (
    SELECT 'users', line_no, NULL, to_json(t) FROM (FROM raw_users UNION ALL BY NAME SELECT NULL AS line_no) t
    UNION ALL
    SELECT 'movies', line_no, NULL, to_json(t) FROM (FROM raw_movies UNION ALL BY NAME SELECT NULL AS line_no) t
    UNION ALL
    SELECT table_name, if(load_date IS NULL, NULL, row_number() OVER ()), load_date, content
    FROM (
        SELECT 'watch_history' AS table_name, load_date, to_json(t) AS content
        FROM (FROM raw_watches UNION ALL BY NAME SELECT NULL AS load_date) t
        UNION ALL SELECT 'reviews', load_date, to_json(t)
        FROM (FROM raw_reviews UNION ALL BY NAME SELECT NULL AS load_date) t
        UNION ALL SELECT 'search_logs', load_date, to_json(t)
        FROM (FROM search_logs UNION ALL BY NAME SELECT NULL AS load_date) t
        UNION ALL SELECT 'recommendation_logs', load_date, to_json(t)
        FROM (FROM raw_recommendations UNION ALL BY NAME SELECT NULL AS load_date) t
    )
)
SELECT table_name, row_no, load_date, column_name, content ->> column_name AS value
FROM (SELECT *, unnest(json_keys(content)) AS column_name FROM source_rows)
WHERE column_name NOT IN ('line_no', 'load_date')
