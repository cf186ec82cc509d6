-- uses: source_cells
WITH cells AS (
    SELECT table_name, column_name, try_cast(value AS DOUBLE) AS x,
           quantile_cont(x, 0.5) OVER (PARTITION BY table_name, column_name) AS fill,
           if(row_no IS NULL, NULL, coalesce(x, fill)) AS filled
    FROM source_cells
    WHERE column_name IN ('age', 'monthly_spend', 'household_size', 'watch_duration_minutes', 'progress_percentage')
)
SELECT table_name, column_name, max(fill) AS fill_value, count(filled) - count(x) AS imputed_cells,
       avg(x) AS mean_before, avg(filled) AS mean_after,
       stddev_samp(x) AS stddev_before, stddev_samp(filled) AS stddev_after
FROM cells
GROUP BY table_name, column_name
