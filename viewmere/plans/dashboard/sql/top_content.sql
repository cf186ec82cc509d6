-- uses: gold_content_performance
SELECT movie_id, (row_number() OVER (ORDER BY round(engagement_score, 9) DESC, movie_id))::INTEGER AS place,
       title, engagement_score, avg_rating, completion_rate, total_watches
FROM gold_content_performance
QUALIFY place <= 10
