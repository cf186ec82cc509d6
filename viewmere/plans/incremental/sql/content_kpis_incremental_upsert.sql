-- uses: gold_content_performance, clean_watches, clean_reviews
SELECT movie_id, total_watches, avg_duration, completion_rate, total_reviews, avg_rating, engagement_score,
       last_load_date
FROM gold_content_performance
LEFT JOIN (
    SELECT movie_id, max(load_date) AS last_load_date
    FROM (SELECT movie_id, load_date FROM clean_watches UNION ALL SELECT movie_id, load_date FROM clean_reviews)
    GROUP BY movie_id
) USING (movie_id)
