-- uses: clean_movies, clean_watches, title_review_metrics
WITH per_title AS (
    SELECT movie_id,
           count(session_id) AS total_watches,
           coalesce(sum(watch_duration), 0) AS total_duration,
           coalesce(avg(watch_duration), 0) AS avg_duration,
           count(*) FILTER (completed = 1) AS completed_watches,
           coalesce(avg(completed), 0) AS completion_rate,
           coalesce(max(r.total_reviews), 0) AS total_reviews,
           coalesce(max(r.avg_rating), 0) AS avg_rating,
           title, m.genre, release_year
    FROM clean_movies m LEFT JOIN clean_watches USING (movie_id) LEFT JOIN title_review_metrics r USING (movie_id)
    GROUP BY ALL
)
SELECT *,
       0.3 * if(max(total_watches) OVER () > 0, total_watches / max(total_watches) OVER (), 0)
       + 0.4 * completion_rate
       + 0.3 * if(max(avg_rating) OVER () > 0, avg_rating / max(avg_rating) OVER (), 0) AS engagement_score
FROM per_title
