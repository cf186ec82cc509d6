-- uses: source_cells, profiled_columns
WITH runs AS (
    SELECT true AS newest, * FROM source_cells
    UNION ALL SELECT false, * FROM source_cells WHERE load_date IS NULL OR load_date < DATE '2025-07-01'
),
scored AS (
    SELECT *, if(role = 'number', try_cast(value AS DOUBLE), NULL) AS x,
           abs(x - avg(x) OVER w) / nullif(stddev_samp(x) OVER w, 0) AS z
    FROM runs LEFT JOIN profiled_columns USING (table_name, column_name)
    WINDOW w AS (PARTITION BY newest, table_name, column_name)
),
metrics(newest, table_name, column_name, metric, amount) AS (
    SELECT newest, table_name, column_name, 'missing_percentage',
           100 * (count(row_no) - count(value)) / greatest(count(row_no), 1)
    FROM scored GROUP BY ALL
    UNION ALL
    SELECT newest, table_name, column_name, 'outlier_percentage',
           100 * count(*) FILTER (z > 3) / greatest(count(row_no), 1)
    FROM scored WHERE role = 'number' GROUP BY ALL
    UNION ALL
    SELECT newest, table_name, column_name, 'unique_values', count(DISTINCT value)
    FROM scored WHERE role = 'category' GROUP BY ALL
    UNION ALL
    SELECT newest, table_name, column_name, 'invalid_dates', count(row_no) - count(value)
    FROM scored WHERE role = 'time' GROUP BY ALL
)
SELECT table_name, column_name, metric, TIMESTAMP '2026-01-01' AS report_time,
       max(amount) FILTER (newest) AS metric_value, max(amount) FILTER (NOT newest) AS previous_value
FROM metrics
GROUP BY table_name, column_name, metric
