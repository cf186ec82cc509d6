-- uses: source_cells
WITH rules(table_name, rule_name, column_name) AS (
    VALUES ('users', 'plan', 'subscription_plan'), ('users', 'age', 'age'),
           ('users', 'join_date', 'subscription_start_date'), ('users', 'spend', 'monthly_spend'),
           ('watch_history', 'watch_duration', 'watch_duration_minutes'), ('movies', 'runtime', 'duration_minutes')
),
checked AS (
    SELECT *, try_cast(value AS DOUBLE) AS x,
           CASE rule_name
               WHEN 'plan' THEN lower(value) IN ('basic', 'standard', 'premium')
               WHEN 'age' THEN x BETWEEN 13 AND 100
               WHEN 'join_date' THEN value BETWEEN '2020-01-01' AND '2026-01-01'
               WHEN 'spend' THEN x >= 0 AND x < 200
               WHEN 'watch_duration' THEN x >= 0 AND x < 300
               WHEN 'runtime' THEN x > 0
           END AS holds
    FROM source_cells JOIN rules USING (table_name, column_name)
)
SELECT table_name, rule_name, count(value) AS checked_rows, count(*) FILTER (NOT holds) AS violations,
       100 * violations / greatest(count(row_no), 1) AS violation_percentage
FROM checked
GROUP BY table_name, rule_name
