-- uses: clean_movies
WITH attributes AS (
    SELECT movie_id, imdb_rating, unnest([1, 2, 3, 4, 5, 6]) AS position,
           unnest([content_type, genre, genre_secondary, content_rating, language, country_of_origin]) AS value
    FROM clean_movies
)
SELECT a.movie_id, b.movie_id AS similar_movie_id,
       (row_number() OVER (
           PARTITION BY a.movie_id ORDER BY count(*) DESC, b.imdb_rating DESC NULLS LAST, b.movie_id
       ))::INTEGER AS place,
       count(*)::INTEGER AS shared_attributes
FROM attributes a JOIN attributes b ON a.position = b.position AND a.value = b.value AND a.movie_id != b.movie_id
GROUP BY a.movie_id, b.movie_id, b.imdb_rating
QUALIFY place <= 5
