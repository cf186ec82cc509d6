-- uses: clean_reviews
SELECT movie_id, count(rating) AS total_reviews, coalesce(avg(rating), 0) AS avg_rating
FROM clean_reviews
GROUP BY movie_id
