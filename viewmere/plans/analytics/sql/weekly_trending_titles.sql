-- uses: clean_watches, clean_movies
WITH weeks AS (
    SELECT date_trunc('week', watch_date)::DATE AS week_start, movie_id, count(DISTINCT user_id) AS viewers
    FROM clean_watches
    WHERE watch_date < TIMESTAMP '2026-01-01'
    GROUP BY ALL
),
gains AS (
    SELECT this.*, coalesce(prior.viewers, 0) AS previous_viewers, this.viewers - previous_viewers AS gain
    FROM weeks this LEFT JOIN weeks prior ON prior.movie_id = this.movie_id AND prior.week_start = this.week_start - 7
)
SELECT week_start, movie_id,
       (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id))::INTEGER AS place,
       title, viewers, previous_viewers, gain
FROM gains JOIN clean_movies USING (movie_id)
WHERE gain > 0
QUALIFY place <= 10
