WITH RECURSIVE addresses AS (
    SELECT DISTINCT user_id, lower(trim(email, ' ')) AS address FROM users WHERE user_id IS NOT NULL AND address != ''
),
reached(user_id, other) AS (
    SELECT user_id, user_id FROM users WHERE user_id IS NOT NULL
    UNION
    SELECT reached.user_id, b.user_id
    FROM reached JOIN addresses a ON a.user_id = reached.other JOIN addresses b ON b.address = a.address
)
SELECT reached.user_id, arg_min(other, line_no) AS main_user_id, count(DISTINCT other) AS cluster_size
FROM reached JOIN users ON users.user_id = reached.other
GROUP BY reached.user_id
