-- uses: raw_watches
WITH deliveries AS (
    SELECT load_date, count(*) AS total_records, count(*) - count(DISTINCT w) AS total_duplicates,
           [count(*) - count(user_id), count(*) - count(movie_id), count(*) - count(watch_date),
            count(*) - count(watch_duration_minutes)] AS gaps
    FROM raw_watches w
    GROUP BY load_date
)
SELECT load_date, total_records,
       ['user_id', 'movie_id', 'watch_date', 'watch_duration_minutes'][list_position(gaps, list_max(gaps))]
           AS worst_column,
       100 * list_max(gaps) / total_records AS missing_percentage,
       10 * list_max(gaps) > total_records AS missing_alert,
       total_duplicates,
       20 * total_duplicates > total_records AS duplicate_alert
FROM deliveries
