-- uses: source_cells
SELECT table_name, column_name, count(DISTINCT value) AS distinct_values, distinct_values > 50 AS above_limit
FROM source_cells
WHERE table_name != 'reviews' AND column_name IN (
    'gender', 'country', 'state_province', 'city', 'subscription_plan', 'primary_device',
    'content_type', 'genre_primary', 'genre_secondary', 'rating', 'language', 'country_of_origin',
    'device_type', 'action', 'quality', 'location_country', 'recommendation_type', 'time_of_day', 'algorithm_version'
)
GROUP BY table_name, column_name
