WITH /*session_fact*/,
vals AS (
    SELECT 'watch_duration_minutes' AS metric, 30 AS n, watch_duration_minutes AS x FROM fact
    UNION ALL
    SELECT 'engagement_score' AS metric, 20 AS n, engagement_score AS x FROM fact
),
bounds AS (SELECT metric, min(x) AS lo, max(x) AS hi FROM vals WHERE x IS NOT NULL GROUP BY metric),
binned AS (
    SELECT v.metric, v.n, b.lo, b.hi,
           CAST(CASE WHEN b.hi = b.lo THEN 1 ELSE least(floor(v.n * (v.x - b.lo) / (b.hi - b.lo)) + 1, v.n) END
                AS INTEGER) AS bin
    FROM vals v JOIN bounds b USING (metric) WHERE v.x IS NOT NULL
)
SELECT metric, bin, lo + (bin - 1) * (hi - lo) / n AS lower, lo + bin * (hi - lo) / n AS upper,
       count(*) AS sessions
FROM binned GROUP BY metric, n, lo, hi, bin
