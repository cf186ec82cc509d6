-- The viewing log, with NaN as null.
SELECT * REPLACE (
    if(isnan(watch_duration_minutes), NULL, watch_duration_minutes) AS watch_duration_minutes,
    if(isnan(progress_percentage), NULL, progress_percentage) AS progress_percentage,
    if(isnan(user_rating), NULL, user_rating) AS user_rating
)
FROM watch_history
