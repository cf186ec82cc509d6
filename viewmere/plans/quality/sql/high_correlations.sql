-- uses: source_cells
WITH numbers AS (
    SELECT table_name, row_no, column_name, try_cast(value AS DOUBLE) AS x
    FROM source_cells
    WHERE column_name IN (
        'age', 'monthly_spend', 'household_size', 'release_year', 'duration_minutes', 'imdb_rating',
        'production_budget', 'box_office_revenue', 'number_of_seasons', 'number_of_episodes',
        'watch_duration_minutes', 'progress_percentage', 'user_rating', 'recommendation_score', 'position_in_list'
    )
)
SELECT a.table_name, a.column_name AS column_a, b.column_name AS column_b,
       count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'NaN') AS correlation,
       coalesce(abs(correlation) > 0.8, false) AS is_high
FROM numbers a
JOIN numbers b
  ON a.table_name = b.table_name AND a.row_no IS NOT DISTINCT FROM b.row_no AND a.column_name < b.column_name
GROUP BY a.table_name, a.column_name, b.column_name
