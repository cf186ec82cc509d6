-- The first row of every user.
-- uses: standard_users
SELECT * FROM standard_users
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no) = 1
