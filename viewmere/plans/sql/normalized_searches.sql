-- All searches with their normalised text, which is null if nothing was asked.
SELECT *, nullif(trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS query_text
FROM search_logs
