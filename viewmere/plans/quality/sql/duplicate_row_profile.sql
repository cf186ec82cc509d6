-- uses: source_cells
SELECT table_name,
       count(row_no) AS total_records,
       count(row_no) - count(DISTINCT content) FILTER (row_no IS NOT NULL) AS total_duplicates,
       100 * total_duplicates / greatest(total_records, 1) AS duplicate_percentage,
       20 * total_duplicates > total_records AS above_threshold
FROM (SELECT table_name, row_no, list(value ORDER BY column_name) AS content FROM source_cells GROUP BY ALL)
GROUP BY table_name
