-- The columns that are profiled for outliers, for their distribution and for their range.
SELECT role, split_part(name, '.', 1) AS table_name, split_part(name, '.', 2) AS column_name
FROM (
    SELECT 'number' AS role, unnest([
        'users.age', 'movies.release_year', 'movies.duration_minutes', 'watch_history.watch_duration_minutes',
        'reviews.rating'
    ]) AS name
    UNION ALL SELECT 'category', unnest([
        'users.subscription_plan', 'users.country', 'users.gender', 'movies.genre_primary',
        'recommendation_logs.was_clicked'
    ])
    UNION ALL SELECT 'time', unnest([
        'users.subscription_start_date', 'watch_history.watch_date', 'reviews.review_date',
        'search_logs.search_date', 'recommendation_logs.recommendation_date'
    ])
)
