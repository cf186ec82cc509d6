-- uses: raw_watches
SELECT session_id, user_id, movie_id, watch_date, watch_duration_minutes AS watch_duration, load_date,
       min(load_date) OVER (PARTITION BY session_id) AS first_load_date,
       count(*) OVER (PARTITION BY session_id) AS deliveries
FROM raw_watches
QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY load_date DESC, watch_duration_minutes DESC NULLS LAST, watch_date DESC NULLS LAST,
             user_id DESC NULLS LAST, movie_id DESC NULLS LAST
) = 1
