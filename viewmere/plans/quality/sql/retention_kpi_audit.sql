-- uses: retention_scores
SELECT as_of_date, count(user_id) AS total_users, count(*) FILTER (is_active) AS active_users,
       avg(raw_score) AS avg_raw_score, max(raw_score) AS max_raw_score,
       avg(least(greatest(raw_score, 0), 1)) FILTER (user_id IS NOT NULL) AS avg_clipped_score,
       count(*) FILTER (round(raw_score, 9) < 0) AS scores_below_zero,
       count(*) FILTER (round(raw_score, 9) > 1) AS scores_above_one,
       count(user_id) - count(first_watch) AS null_first_watch,
       count(user_id) - count(last_watch) AS null_last_watch,
       count(user_id) - count(join_date) AS null_join_date
FROM unnest([DATE '2026-01-01', DATE '2025-01-01']) runs(as_of_date) LEFT JOIN retention_scores USING (as_of_date)
GROUP BY as_of_date
