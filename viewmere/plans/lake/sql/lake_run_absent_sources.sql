-- Holds as long as no id is a null token, which the CSV reader would make null.
-- uses: lake_inventory, raw_watches, raw_reviews, clean_movies
WITH unchecked_titles AS (
    SELECT (SELECT count(*) FROM raw_watches w WHERE w.movie_id = m.movie_id) AS plays,
           (SELECT count(*) FROM raw_watches w
            WHERE w.movie_id = m.movie_id AND watch_duration_minutes >= m.duration * 0.9::DOUBLE) AS completions,
           (SELECT coalesce(avg(rating), 0) FROM raw_reviews r WHERE r.movie_id = m.movie_id) AS stars,
           (SELECT count(*) FROM recommendation_logs r WHERE r.movie_id = m.movie_id) AS shown,
           (SELECT avg(was_clicked::INTEGER) FROM recommendation_logs r WHERE r.movie_id = m.movie_id) AS clicked
    FROM clean_movies m
),
scores(run_name, table_name, score) AS (
    SELECT 'viewing_only', 'content_performance_kpis',
           0.3 * total_watches / greatest(max(total_watches) OVER (), 1) + 0.4 * completion_rate
    FROM gold_content_performance
    UNION ALL
    SELECT 'no_accounts', 'content_performance_kpis',
           0.3 * plays / greatest(max(plays) OVER (), 1) + 0.4 * completions / greatest(plays, 1)
           + 0.3 * if(max(stars) OVER () > 0, stars / max(stars) OVER (), 0)
    FROM unchecked_titles
    UNION ALL
    SELECT 'no_accounts', 'recommendation_kpis', coalesce(clicked, 0) * shown / greatest(max(shown) OVER (), 1)
    FROM unchecked_titles
),
runs(run_name, left_out) AS (
    VALUES ('viewing_only', ['reviews', 'search_logs', 'recommendation_logs', 'recommendation_kpis']),
           ('no_accounts', ['users', 'user_engagement_kpis', 'retention_kpis'])
)
SELECT run_name, layer, table_name,
       NOT list_contains(left_out, table_name) AS produced,
       CASE WHEN NOT produced THEN NULL
            WHEN run_name = 'no_accounts' AND layer = 'silver' AND table_name != 'movies' THEN rows_in
            ELSE row_count
       END AS row_count,
       if(produced, coalesce(total, score_sum), NULL) AS score_sum
FROM (SELECT * FROM runs, lake_inventory)
LEFT JOIN silver_layer_build USING (table_name)
LEFT JOIN (SELECT run_name, table_name, sum(score) AS total FROM scores GROUP BY ALL) USING (run_name, table_name)
