WITH /*session_fact*/,
per_show AS (
    SELECT show_name, count(*) AS sessions, sum(watch_duration_minutes) / 60.0 AS total_hours,
           avg(engagement_score) AS avg_engagement
    FROM fact WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00' GROUP BY show_name
)
SELECT CAST(row_number() OVER (ORDER BY sessions DESC, show_name) AS INTEGER) AS rank, show_name, sessions,
       total_hours, avg_engagement
FROM per_show ORDER BY sessions DESC, show_name LIMIT 10
