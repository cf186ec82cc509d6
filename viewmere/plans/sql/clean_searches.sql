-- The searches of known users.
-- uses: normalized_searches
SELECT * FROM normalized_searches WHERE user_id IN (SELECT user_id FROM users)
