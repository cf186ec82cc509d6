-- uses: clean_users, clean_watches
SELECT device_type, count(*) AS watches, count(DISTINCT user_id) AS viewers,
       avg(watch_duration) AS avg_duration, quantile_cont(watch_duration, 0.5) AS median_duration,
       avg(completed) AS completion_rate, avg(is_download::INTEGER) AS download_rate,
       count(*) FILTER (primary_device = device_type) / count(*) AS primary_device_rate
FROM clean_watches JOIN clean_users USING (user_id)
WHERE device_type IS NOT NULL
GROUP BY device_type
