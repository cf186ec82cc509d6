-- uses: clean_watches
WITH plays AS (
    SELECT user_id, session_id, movie_id, watch_date AS started,
           watch_date + to_minutes(ceil(least(greatest(coalesce(watch_duration, 0), 0), 1440))::BIGINT) AS ended
    FROM clean_watches
    WHERE watch_date IS NOT NULL
),
marked AS (
    SELECT *, coalesce(started > INTERVAL 30 MINUTE + max(ended) OVER (
               PARTITION BY user_id ORDER BY started ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ), true) AS opens
    FROM plays
)
SELECT user_id, min(started) AS sitting_start, max(ended) AS sitting_end,
       count(DISTINCT session_id) AS plays, count(DISTINCT movie_id) AS titles
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY started) AS sitting FROM marked)
GROUP BY user_id, sitting
