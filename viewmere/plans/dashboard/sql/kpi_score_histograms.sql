-- uses: gold_user_engagement, gold_user_retention
WITH scores AS (
    SELECT *, min(x) OVER (PARTITION BY score_name) AS lo, max(x) OVER (PARTITION BY score_name) AS hi
    FROM (
        SELECT 'engagement' AS score_name, round(engagement_score, 9) AS x FROM gold_user_engagement
        UNION ALL SELECT 'retention', round(retention_score, 9) FROM gold_user_retention
    )
),
binned AS (
    SELECT score_name, x, if(lo = hi, 0, least(floor(30 * (x - lo) / (hi - lo)), 29))::INTEGER AS bin_no FROM scores
),
bins AS (
    SELECT *, unnest(range(if(lo = hi, 1, 30)))::INTEGER AS bin_no FROM (SELECT DISTINCT score_name, lo, hi FROM scores)
)
SELECT score_name, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
       count(x) AS user_count
FROM bins LEFT JOIN binned USING (score_name, bin_no)
GROUP BY score_name, bin_no, lo, hi
