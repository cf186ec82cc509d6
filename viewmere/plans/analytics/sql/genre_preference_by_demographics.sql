-- uses: clean_users, clean_watches
SELECT *,
       watches / sum(watches) OVER (PARTITION BY age_decade, gender) AS genre_share,
       genre_share / (sum(watches) OVER (PARTITION BY genre) / sum(watches) OVER ()) AS lift
FROM (
    SELECT (floor(age / 10) * 10)::INTEGER AS age_decade, gender, genre,
           count(*) AS watches, count(DISTINCT user_id) AS viewers
    FROM clean_watches JOIN clean_users USING (user_id)
    WHERE age IS NOT NULL AND gender IS NOT NULL AND genre IS NOT NULL
    GROUP BY ALL
)
