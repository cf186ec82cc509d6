-- uses: source_cells, profiled_columns, zscore_outlier_rows
SELECT table_name, column_name,
       avg(try_cast(value AS DOUBLE)) AS mean_value,
       stddev_samp(try_cast(value AS DOUBLE)) AS stddev_value,
       coalesce(max(outliers), 0) AS outlier_count,
       100 * outlier_count / greatest(count(row_no), 1) AS outlier_percentage
FROM source_cells
JOIN profiled_columns USING (table_name, column_name)
LEFT JOIN (SELECT table_name, column_name, count(*) AS outliers FROM zscore_outlier_rows GROUP BY ALL)
    USING (table_name, column_name)
WHERE role = 'number'
GROUP BY table_name, column_name
