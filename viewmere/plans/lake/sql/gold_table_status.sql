-- uses: lake_inventory
SELECT table_name, 'complete' AS state, row_count, column_count
FROM lake_inventory
JOIN (
    VALUES ('user_engagement_kpis', 9), ('content_performance_kpis', 12),
           ('recommendation_kpis', 7), ('retention_kpis', 11)
) widths(table_name, column_count) USING (table_name)
