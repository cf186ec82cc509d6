-- uses: clean_movies
SELECT movie_id, line_no, title, genre, release_year, duration, content_rating FROM clean_movies
