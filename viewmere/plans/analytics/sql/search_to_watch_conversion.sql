-- uses: clean_searches, clean_watches
SELECT query_text, count(*) AS searches, count(DISTINCT user_id) AS searchers, count(next_play) AS converted,
       count(next_play) / count(*) AS conversion_rate,
       avg((epoch_us(next_play) - epoch_us(search_date)) / 1e6) AS avg_seconds_to_watch
FROM (
    SELECT *, (
        SELECT min(watch_date) FROM clean_watches w
        WHERE w.user_id = s.user_id AND w.watch_date BETWEEN s.search_date AND s.search_date + INTERVAL 30 MINUTE
    ) AS next_play
    FROM clean_searches s
    WHERE query_text IS NOT NULL AND search_date IS NOT NULL
)
GROUP BY query_text
