-- uses: source_cells, profiled_columns
WITH counts AS (
    SELECT table_name, column_name, value AS category, count(row_no) AS row_count,
           100 * count(row_no) / sum(count(row_no)) OVER (PARTITION BY table_name, column_name) AS percentage
    FROM source_cells JOIN profiled_columns USING (table_name, column_name)
    WHERE role = 'category'
    GROUP BY table_name, column_name, value
)
SELECT *,
       count(*) OVER (PARTITION BY table_name, column_name) AS unique_values,
       row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, category) AS place,
       place <= 5 AS in_top_five
FROM counts
WHERE category IS NOT NULL
