-- uses: clean_recommendations
SELECT coalesce(algorithm_version, 'unknown') AS algorithm_version,
       count(*) AS impressions, count(*) FILTER (was_clicked) AS click_count, sum(chance) AS expected_clicks,
       click_count / nullif(expected_clicks, 0) AS click_lift,
       (click_count - expected_clicks) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS z_score
FROM (
    SELECT *, avg(was_clicked::INTEGER) OVER (PARTITION BY position_in_list) AS chance
    FROM clean_recommendations
    WHERE was_clicked IS NOT NULL AND position_in_list IS NOT NULL
)
GROUP BY 1
