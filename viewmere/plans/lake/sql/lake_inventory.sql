-- The size of each table of a finished lake.
-- uses: silver_layer_build
-- uses: gold_user_engagement, gold_content_performance, gold_recommendation_kpis, gold_user_retention
WITH gold(table_name, row_count, events, score) AS (
    SELECT 'user_engagement_kpis', count(*), sum(total_watches), sum(engagement_score) FROM gold_user_engagement
    UNION ALL SELECT 'retention_kpis', count(*), sum(total_watches), sum(retention_score) FROM gold_user_retention
    UNION ALL SELECT 'content_performance_kpis', count(*), sum(total_watches), sum(engagement_score)
              FROM gold_content_performance
    UNION ALL SELECT 'recommendation_kpis', count(*), sum(times_recommended), sum(recommendation_relevance)
              FROM gold_recommendation_kpis
)
SELECT 'gold' AS layer, table_name, row_count,
       coalesce(events, 0)::BIGINT AS event_total, coalesce(score, 0) AS score_sum
FROM gold
UNION ALL SELECT 'bronze', table_name, rows_in, NULL, NULL FROM silver_layer_build
UNION ALL SELECT 'silver', table_name, rows_out, NULL, NULL FROM silver_layer_build
