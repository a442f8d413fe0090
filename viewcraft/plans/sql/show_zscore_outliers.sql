WITH /*session_fact*/,
totals AS (
    SELECT show_name, sum(CAST(watch_duration_minutes AS DECIMAL(38, 9)))::DOUBLE AS total_minutes
    FROM fact GROUP BY show_name
),
s AS (SELECT avg(total_minutes) AS m, stddev_samp(total_minutes) AS sd FROM totals)
SELECT show_name, total_minutes, (total_minutes - m) / sd AS z FROM totals, s WHERE abs(total_minutes - m) > 3 * sd
