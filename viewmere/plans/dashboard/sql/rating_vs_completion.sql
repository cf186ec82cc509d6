-- uses: gold_content_performance
SELECT movie_id, avg_rating, completion_rate, total_watches FROM gold_content_performance
