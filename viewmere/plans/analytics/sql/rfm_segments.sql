-- uses: clean_users, clean_watches
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       CASE WHEN monetary IS NOT NULL
            THEN 1 + 5 * (rank() OVER (ORDER BY monetary NULLS LAST) - 1) // count(monetary) OVER ()
       END::INTEGER AS m_score,
       concat(r_score, f_score, coalesce(m_score, 0)) AS segment
FROM (
    SELECT user_id,
           floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(max(watch_date))) / 864e8)::BIGINT AS recency_days,
           count(*) AS frequency, monthly_spend AS monetary
    FROM clean_watches JOIN clean_users USING (user_id)
    WHERE watch_date < TIMESTAMP '2026-01-01'
    GROUP BY user_id, monthly_spend
)
