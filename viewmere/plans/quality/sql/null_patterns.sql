-- uses: source_cells
SELECT table_name, pattern, null_columns, count(*) AS row_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS percentage
FROM (
    SELECT table_name,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (value IS NULL), '') AS pattern,
           (count(*) - count(value))::INTEGER AS null_columns
    FROM source_cells
    WHERE row_no IS NOT NULL
    GROUP BY table_name, row_no
)
GROUP BY table_name, pattern, null_columns
