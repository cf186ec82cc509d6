-- uses: missing_value_profile
SELECT table_name,
       CASE column_name
           WHEN 'subscription_plan' THEN 'subscription_type' WHEN 'subscription_start_date' THEN 'join_date'
           WHEN 'genre_primary' THEN 'genre' WHEN 'duration_minutes' THEN 'duration'
           WHEN 'watch_duration_minutes' THEN 'watch_duration' WHEN 'was_clicked' THEN 'clicked'
           ELSE column_name
       END AS field_name,
       total_records, false AS is_absent, missing_count, missing_count = 0 AS is_valid
FROM missing_value_profile
WHERE (table_name = 'reviews' AND column_name = 'rating') OR field_name IN (
    'user_id', 'subscription_type', 'join_date', 'country', 'age', 'gender',
    'movie_id', 'title', 'release_year', 'genre', 'duration', 'watch_date', 'watch_duration',
    'review_date', 'search_query', 'search_date', 'recommendation_date', 'clicked'
)
