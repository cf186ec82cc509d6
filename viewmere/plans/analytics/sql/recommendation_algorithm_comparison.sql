-- uses: clean_recommendations, clean_watches
SELECT coalesce(algorithm_version, 'unknown') AS algorithm_version,
       coalesce(recommendation_type, 'unknown') AS recommendation_type,
       count(*) AS impressions, count(*) FILTER (was_clicked) AS click_count,
       coalesce(avg(was_clicked::INTEGER), 0) AS click_through_rate,
       count(*) FILTER (converted) AS conversions, conversions / impressions AS conversion_rate
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM clean_watches w
        WHERE w.user_id = r.user_id AND w.movie_id = r.movie_id
          AND w.watch_date::DATE BETWEEN r.recommendation_date AND r.recommendation_date + 6
    ) AS converted
    FROM clean_recommendations r
)
GROUP BY 1, 2
