-- The reviews by known users of known titles.
-- uses: raw_reviews
SELECT * FROM raw_reviews
WHERE user_id IN (SELECT user_id FROM users) AND movie_id IN (SELECT movie_id FROM movies)
