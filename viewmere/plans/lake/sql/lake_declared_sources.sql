WITH exported AS (
    SELECT 'customer' AS source_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR, 'standard' AS c_tier FROM customer)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM orders) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM events) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
),
cells AS (
    SELECT source_name, column_name,
           if(text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
                       '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, text) AS cell,
           if(column_name IN ('c_acctbal', 'o_totalprice'), try_cast(cell AS DOUBLE), NULL) AS number
    FROM exported
),
judged AS (
    SELECT *,
           abs(number - avg(number) OVER same) > 1.5 * nullif(stddev_samp(number) OVER same, 0) AS is_outlier,
           CASE column_name
               WHEN 'c_acctbal' THEN number < 0
               WHEN 'o_orderdate' THEN try_cast(cell AS TIMESTAMP) < TIMESTAMP '1996-01-01'
               WHEN 'o_orderstatus' THEN cell NOT IN ('O', 'F')
               WHEN 'o_custkey' THEN cell NOT IN (SELECT c_custkey::VARCHAR FROM customer WHERE c_custkey IS NOT NULL)
           END AS breaks
    FROM cells
    WINDOW same AS (PARTITION BY source_name, column_name)
)
SELECT source_name, column_name,
       count(stored) AS row_count,
       row_count - count(cell) AS missing_count,
       100 * missing_count > row_count AS above_threshold,
       if(column_name IN ('c_acctbal', 'o_totalprice'), count(*) FILTER (is_outlier), NULL) AS outlier_count,
       if(column_name IN ('c_acctbal', 'o_orderdate', 'o_orderstatus', 'o_custkey'), count(cell) FILTER (breaks), NULL)
           AS violations
FROM (
    SELECT table_name AS source_name, column_name FROM information_schema.columns
    WHERE table_name IN ('customer', 'orders', 'events')
    UNION SELECT 'customer', 'c_tier'
)
LEFT JOIN (SELECT *, true AS stored FROM judged) USING (source_name, column_name)
GROUP BY source_name, column_name
