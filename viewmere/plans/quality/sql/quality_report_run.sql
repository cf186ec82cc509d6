-- uses: missing_value_profile, duplicate_row_profile, zscore_outlier_summary, date_range_profile
SELECT table_name, d.total_records, count(*)::INTEGER AS total_columns, sum(missing_count)::BIGINT AS missing_cells,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (m.above_threshold), '')
           AS columns_above_threshold,
       total_duplicates, duplicate_percentage, d.above_threshold AS duplicates_above_threshold,
       coalesce(sum(outlier_count), 0)::BIGINT AS outlier_cells,
       coalesce(sum(r.invalid_dates), 0)::BIGINT AS invalid_dates
FROM missing_value_profile m
JOIN duplicate_row_profile d USING (table_name)
LEFT JOIN zscore_outlier_summary USING (table_name, column_name)
LEFT JOIN date_range_profile r USING (table_name, column_name)
GROUP BY ALL
