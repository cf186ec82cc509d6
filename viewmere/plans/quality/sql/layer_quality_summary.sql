-- uses: standard_users, clean_users, clean_movies, clean_watches, clean_reviews, clean_searches
-- uses: clean_recommendations
WITH layer_rows(layer, table_name, content) AS (
    SELECT 'bronze', 'users', to_json(t) FROM standard_users t
    UNION ALL SELECT 'bronze', 'movies', to_json(t) FROM raw_movies t
    UNION ALL SELECT 'bronze', 'watch_history', to_json(t) FROM raw_watches t
    UNION ALL SELECT 'bronze', 'reviews', to_json(t) FROM raw_reviews t
    UNION ALL SELECT 'bronze', 'search_logs', to_json(t) FROM search_logs t
    UNION ALL SELECT 'bronze', 'recommendation_logs', to_json(t) FROM raw_recommendations t
    UNION ALL SELECT 'silver', 'users', to_json(t) FROM clean_users t
    UNION ALL SELECT 'silver', 'movies', to_json(t) FROM clean_movies t
    UNION ALL SELECT 'silver', 'watch_history', to_json(t)
              FROM (SELECT * EXCLUDE (genre, completed) FROM clean_watches) t
    UNION ALL SELECT 'silver', 'reviews', to_json(t) FROM clean_reviews t
    UNION ALL SELECT 'silver', 'search_logs', to_json(t) FROM (SELECT * EXCLUDE (query_text) FROM clean_searches) t
    UNION ALL SELECT 'silver', 'recommendation_logs', to_json(t) FROM clean_recommendations t
),
data_rows AS (
    SELECT layer, table_name,
           [(content ->> name) FOR name IN json_keys(content) IF name NOT IN ('line_no', 'load_date')] AS cells
    FROM layer_rows
),
widths AS (
    SELECT unnest(['bronze', 'silver']) AS layer, *
    FROM (
        VALUES ('users', 17), ('movies', 18), ('watch_history', 12), ('reviews', 7), ('search_logs', 6),
               ('recommendation_logs', 11)
    ) t(table_name, total_columns)
)
SELECT layer, table_name, count(cells) AS total_records, total_columns,
       coalesce(100 * avg(1 - list_count(cells) / len(cells)), 0) AS missing_percentage,
       100 * (count(cells) - count(DISTINCT cells)) / greatest(count(cells), 1) AS duplicate_percentage
FROM widths LEFT JOIN data_rows USING (layer, table_name)
GROUP BY layer, table_name, total_columns
