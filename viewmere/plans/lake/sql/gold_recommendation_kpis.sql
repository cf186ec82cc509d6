-- uses: clean_movies, clean_recommendations
WITH per_title AS (
    SELECT movie_id, title, genre,
           count(recommendation_id) AS times_recommended,
           count(*) FILTER (was_clicked) AS times_clicked,
           coalesce(avg(was_clicked::INTEGER), 0) AS click_through_rate
    FROM clean_movies LEFT JOIN clean_recommendations USING (movie_id)
    GROUP BY ALL
)
SELECT movie_id, times_recommended, times_clicked, click_through_rate,
       click_through_rate * times_recommended / greatest(max(times_recommended) OVER (), 1)
           AS recommendation_relevance,
       title, genre
FROM per_title
