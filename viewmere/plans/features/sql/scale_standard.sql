-- uses: clean_users
SELECT user_id,
       (COLUMNS(* EXCLUDE user_id) - avg(COLUMNS(* EXCLUDE user_id)) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE user_id)) OVER (), 0), 1) AS "\0"
FROM (SELECT user_id, age, monthly_spend, household_size FROM clean_users)
