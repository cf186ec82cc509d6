-- uses: source_cells, profiled_columns
SELECT table_name, column_name,
       min(try_cast(value AS TIMESTAMP))::DATE AS min_date, max(try_cast(value AS TIMESTAMP))::DATE AS max_date,
       count(row_no) - count(value) AS invalid_dates,
       count(DISTINCT value) AS unique_dates,
       count(value) > 0 AS has_valid_dates
FROM source_cells JOIN profiled_columns USING (table_name, column_name)
WHERE role = 'time'
GROUP BY table_name, column_name
