-- uses: source_cells, profiled_columns
SELECT table_name, max(load_date) AS last_load_date, DATE '2026-01-01' - max(load_date) AS age_days,
       count(*) FILTER (lag > 1) AS late_rows, count(*) FILTER (lag < 0) AS future_rows, max(lag) AS max_lag_days
FROM (
    SELECT table_name, load_date, load_date - try_cast(value AS TIMESTAMP)::DATE AS lag
    FROM source_cells JOIN profiled_columns USING (table_name, column_name)
    WHERE role = 'time' AND table_name != 'users'
)
GROUP BY table_name
