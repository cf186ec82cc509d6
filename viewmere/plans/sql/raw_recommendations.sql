-- The recommendation log, with NaN as null.
SELECT * REPLACE (if(isnan(recommendation_score), NULL, recommendation_score) AS recommendation_score)
FROM recommendation_logs
