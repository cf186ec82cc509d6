-- uses: source_cells
SELECT table_name, column_name,
       count(row_no) AS total_records,
       count(row_no) - count(value) AS missing_count,
       100 * missing_count / greatest(total_records, 1) AS missing_percentage,
       10 * missing_count > total_records AS above_threshold,
       20 * missing_count <= total_records AS is_complete
FROM source_cells
GROUP BY table_name, column_name
