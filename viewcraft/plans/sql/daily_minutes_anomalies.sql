WITH /*session_fact*/,
daily AS (
    SELECT CAST(watch_date AS DATE) AS watch_day,
           sum(CAST(watch_duration_minutes AS DECIMAL(38, 9)))::DOUBLE AS total_minutes
    FROM fact GROUP BY 1
),
v AS (SELECT *, CASE WHEN total_minutes > 0 THEN ln(total_minutes) ELSE 0 END AS lv FROM daily),
x AS (SELECT *, lv - coalesce(lag(lv) OVER (ORDER BY watch_day), 0) AS metric_value FROM v),
s AS (
    SELECT *, avg(metric_value) OVER (ORDER BY watch_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS m,
           stddev_samp(metric_value) OVER (ORDER BY watch_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS sd
    FROM x
),
z AS (SELECT *, CASE WHEN sd IS NULL OR sd = 0 THEN NULL ELSE (metric_value - m) / sd END AS sigma FROM s)
SELECT watch_day, total_minutes, metric_value, sigma FROM z
WHERE watch_day >= DATE '2024-03-18' AND watch_day < DATE '2024-04-01' AND abs(sigma) > 3
