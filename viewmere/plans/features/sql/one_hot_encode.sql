-- uses: user_categories
WITH flagged AS (
    SELECT position, level AS flag
    FROM (SELECT DISTINCT position, level FROM user_categories WHERE level IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY position ORDER BY level) > 1
)
SELECT user_id,
       coalesce(list((level IS NOT DISTINCT FROM flag)::INTEGER ORDER BY position, flag) FILTER (flag IS NOT NULL), [])
           AS flags,
       coalesce(string_agg(column_name || '_' || flag, '|' ORDER BY position) FILTER (level = flag), '') AS hot_flags
FROM user_categories LEFT JOIN flagged USING (position)
GROUP BY user_id
