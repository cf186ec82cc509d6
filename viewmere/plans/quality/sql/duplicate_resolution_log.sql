-- uses: source_cells
WITH losers AS (
    SELECT table_name, line_no, id, min(line_no) OVER (PARTITION BY table_name, id) AS kept_line_no
    FROM (
        SELECT 'users' AS table_name, line_no, user_id AS id FROM users
        UNION ALL SELECT 'movies', line_no, movie_id FROM movies
    )
    WHERE id IS NOT NULL
    QUALIFY line_no > kept_line_no
)
SELECT l.table_name, line_no AS dropped_line_no, id AS record_id, kept_line_no,
       coalesce(string_agg(a.column_name, ',' ORDER BY a.column_name) FILTER (a.value IS DISTINCT FROM b.value), '')
           AS differing_columns,
       differing_columns = '' AS is_exact_copy
FROM losers l
JOIN source_cells a ON a.table_name = l.table_name AND a.row_no = l.line_no
JOIN source_cells b ON b.table_name = l.table_name AND b.row_no = l.kept_line_no AND b.column_name = a.column_name
GROUP BY l.table_name, line_no, id, kept_line_no
