-- uses: retention_scores
SELECT * EXCLUDE (as_of_date, raw_score), least(greatest(raw_score, 0), 1) AS retention_score
FROM retention_scores
WHERE as_of_date = DATE '2026-01-01'
