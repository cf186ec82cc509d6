-- uses: clean_searches
WITH queries AS (
    SELECT query_text, count(DISTINCT user_id) AS searchers
    FROM clean_searches
    WHERE query_text IS NOT NULL
    GROUP BY ALL
),
beginnings AS (
    SELECT DISTINCT substring(query_text, 1, size) AS typed, query_text, searchers
    FROM (SELECT *, unnest(generate_series(1, 10)) AS size FROM queries)
)
SELECT typed, query_text,
       (row_number() OVER (PARTITION BY typed ORDER BY searchers DESC, query_text))::INTEGER AS place, searchers
FROM beginnings
QUALIFY place <= 5
