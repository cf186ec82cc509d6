-- The recommendations of known titles to known users.
-- uses: raw_recommendations
SELECT * FROM raw_recommendations
WHERE user_id IN (SELECT user_id FROM users) AND movie_id IN (SELECT movie_id FROM movies)
