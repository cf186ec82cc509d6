-- The first row of every title, under layer names.
-- uses: raw_movies
SELECT * RENAME (genre_primary AS genre, duration_minutes AS duration, rating AS content_rating)
FROM raw_movies
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no) = 1
