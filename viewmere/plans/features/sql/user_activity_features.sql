-- uses: clean_users, clean_watches, clean_searches, clean_reviews, clean_recommendations
WITH events AS (
    SELECT *, moment >= TIMESTAMP '2026-01-01' - INTERVAL 90 DAY AS recent
    FROM (
        SELECT user_id, 'play' AS kind, watch_date AS moment, watch_duration, genre FROM clean_watches
        UNION ALL SELECT user_id, 'search', search_date, NULL, NULL FROM clean_searches
        UNION ALL SELECT user_id, 'review', review_date, NULL, NULL FROM clean_reviews
        UNION ALL SELECT user_id, 'click', recommendation_date, NULL, NULL FROM clean_recommendations WHERE was_clicked
    )
    WHERE moment < TIMESTAMP '2026-01-01'
),
favorites AS (
    SELECT user_id, genre AS favorite_genre FROM events WHERE genre IS NOT NULL GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
)
SELECT user_id,
       count(*) FILTER (kind = 'play' AND moment >= TIMESTAMP '2026-01-01' - INTERVAL 30 DAY) AS watches_30d,
       count(*) FILTER (kind = 'play' AND recent) AS watches_90d,
       coalesce(sum(watch_duration) FILTER (recent), 0) AS minutes_90d,
       count(DISTINCT genre) FILTER (recent) AS genres_90d,
       count(*) FILTER (kind = 'search' AND recent) AS searches_90d,
       count(*) FILTER (kind = 'review' AND recent) AS reviews_90d,
       count(*) FILTER (kind = 'click' AND recent) AS clicks_90d,
       floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(max(moment) FILTER (kind = 'play'))) / 864e8)::BIGINT
           AS days_since_last_watch,
       favorite_genre
FROM clean_users LEFT JOIN events USING (user_id) LEFT JOIN favorites USING (user_id)
GROUP BY user_id, favorite_genre
