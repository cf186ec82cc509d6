SELECT action, count(*) AS watches, 100 * count(*) / sum(count(*)) OVER () AS percentage
FROM watch_history
WHERE action IS NOT NULL
GROUP BY action
