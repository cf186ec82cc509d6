-- uses: gold_user_engagement
WITH scores AS (
    SELECT subscription_type, round(engagement_score, 9) AS x,
           quantile_cont(x, 0.25) OVER plan AS q1,
           quantile_cont(x, 0.5) OVER plan AS median_score,
           quantile_cont(x, 0.75) OVER plan AS q3,
           x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM gold_user_engagement
    WHERE subscription_type IS NOT NULL
    WINDOW plan AS (PARTITION BY subscription_type)
)
SELECT subscription_type, count(*) AS user_count, q1, median_score, q3,
       min(x) FILTER (inside) AS lower_whisker, max(x) FILTER (inside) AS upper_whisker,
       count(*) FILTER (NOT inside) AS outlier_count
FROM scores
GROUP BY ALL
