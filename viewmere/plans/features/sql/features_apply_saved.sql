-- uses: clean_users, user_categories
WITH fitted_levels AS (
    SELECT *, row_number() OVER (PARTITION BY position ORDER BY level) AS place
    FROM (SELECT DISTINCT position, level FROM user_categories WHERE join_date < DATE '2025-01-01')
    WHERE level IS NOT NULL
),
encoded AS (
    SELECT user_id,
           coalesce(string_agg(column_name || '_' || level, '|' ORDER BY position) FILTER (place > 1), '') AS hot_flags,
           (count(level) - count(place))::INTEGER AS unseen_levels
    FROM user_categories LEFT JOIN fitted_levels USING (position, level)
    GROUP BY user_id
),
scaled AS (
    SELECT user_id, early,
           (COLUMNS(* EXCLUDE (user_id, early)) - avg(COLUMNS(* EXCLUDE (user_id, early))) FILTER (early) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (user_id, early))) FILTER (early) OVER (), 0), 1) AS "\0"
    FROM (SELECT user_id, join_date < DATE '2025-01-01' AS early, age, monthly_spend, household_size FROM clean_users)
)
SELECT * EXCLUDE (early) FROM scaled JOIN encoded USING (user_id) WHERE early IS NOT TRUE
