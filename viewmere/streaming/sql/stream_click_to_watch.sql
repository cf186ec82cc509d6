SELECT DISTINCT recommendation_id, session_id, user_id, movie_id,
       (watch_date::DATE - recommendation_date)::INTEGER AS days_after
FROM recommendation_logs JOIN watch_history USING (user_id, movie_id)
WHERE was_clicked AND days_after BETWEEN 0 AND 6
