WITH typed AS (
    SELECT *, nullif(trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS query_text
    FROM search_trails
    WHERE sitting_no IS NOT NULL AND search_date IS NOT NULL AND query_text IS NOT NULL
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY sitting_no, user_id, search_date, query_text)
),
steps AS (
    SELECT query_text, user_id,
           lead(query_text) OVER (PARTITION BY sitting_no ORDER BY search_date, entry_no) AS next_query
    FROM typed
)
SELECT query_text, next_query,
       count(DISTINCT user_id) AS searchers,
       row_number() OVER (PARTITION BY query_text ORDER BY searchers DESC, next_query)::INTEGER AS place
FROM steps
WHERE query_text != next_query
GROUP BY query_text, next_query
HAVING searchers >= 2
QUALIFY place <= 5
