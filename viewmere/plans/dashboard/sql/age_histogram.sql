-- uses: standard_users
WITH ages AS (
    SELECT age, min(age) OVER () AS lo, max(age) OVER () AS hi FROM standard_users WHERE age IS NOT NULL
),
binned AS (SELECT age, if(lo = hi, 0, least(floor(30 * (age - lo) / (hi - lo)), 29)) AS bin FROM ages),
bins AS (SELECT lo, hi, unnest(range(if(lo = hi, 1, 30)))::INTEGER AS bin_no FROM (SELECT DISTINCT lo, hi FROM ages))
SELECT bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
       count(age) AS user_count
FROM bins LEFT JOIN binned ON bin = bin_no
GROUP BY bin_no, lo, hi
