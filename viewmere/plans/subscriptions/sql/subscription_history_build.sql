WITH states AS (
    SELECT user_id, event_at, if(event_type = 'cancel', NULL, coalesce(plan, 'unknown')) AS held
    FROM subscription_events
    WHERE user_id IN (SELECT user_id FROM users)
      AND event_at < TIMESTAMP '2026-01-01'
      AND event_type IN ('start', 'change', 'cancel')
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY user_id, event_at)
),
changes AS (
    SELECT * FROM states QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY user_id ORDER BY event_at)
)
SELECT user_id,
       event_at AS valid_from,
       lead(event_at) OVER onwards AS valid_to,
       held AS subscription_type,
       CASE WHEN valid_to IS NOT NULL THEN if(lead(held) OVER onwards IS NULL, 'cancel', 'change') END AS end_reason
FROM changes
WINDOW onwards AS (PARTITION BY user_id ORDER BY event_at)
QUALIFY held IS NOT NULL
