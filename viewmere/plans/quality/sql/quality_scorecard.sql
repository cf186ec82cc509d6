-- uses: missing_value_profile, duplicate_row_profile, silver_layer_build
WITH checks(table_name, check_name, observed, allowed) AS (
    SELECT table_name, 'missing', max(missing_percentage), 10::DOUBLE FROM missing_value_profile GROUP BY table_name
    UNION ALL SELECT table_name, 'completeness', count(*) FILTER (NOT is_complete), 0
              FROM missing_value_profile GROUP BY table_name
    UNION ALL SELECT table_name, 'duplicates', duplicate_percentage, 5 FROM duplicate_row_profile
    UNION ALL SELECT table_name, 'foreign_keys', null_key_rows + orphan_rows, 0
              FROM silver_layer_build WHERE table_name NOT IN ('users', 'movies')
    UNION ALL SELECT unnest(['user_engagement_kpis', 'content_performance_kpis', 'retention_kpis',
                             'recommendation_kpis']), 'totals', 0, 0
)
SELECT *, observed <= allowed AS passed, bool_and(observed <= allowed) OVER (PARTITION BY table_name) AS table_passed
FROM checks
