-- uses: clean_watches
WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM clean_watches)
),
shared AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS common_viewers,
           count(*) / sqrt(a.audience * b.audience) AS similarity
    FROM views a JOIN views b ON a.user_id = b.user_id AND a.movie_id != b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
    HAVING count(*) >= 3
)
SELECT movie_id, similar_movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id))::INTEGER
           AS place,
       common_viewers, similarity
FROM shared
QUALIFY place <= 10
