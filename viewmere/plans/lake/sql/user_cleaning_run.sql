-- uses: raw_users
WITH kept AS (
    SELECT line_no, user_id, email,
           coalesce(age, (SELECT quantile_cont(age, 0.5) FROM raw_users)) AS age,
           coalesce(gender, 'Unknown') AS gender,
           monthly_spend
    FROM raw_users
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY line_no) = 1
),
with_quartiles AS (
    SELECT *, quantile_cont(monthly_spend, 0.25) OVER () AS q1, quantile_cont(monthly_spend, 0.75) OVER () AS q3
    FROM kept
)
SELECT * EXCLUDE (q1, q3) FROM with_quartiles
WHERE monthly_spend BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9
