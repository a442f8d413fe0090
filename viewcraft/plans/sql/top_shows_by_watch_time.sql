WITH /*session_fact*/,
per_show AS (
    SELECT show_name, sum(CAST(watch_duration_minutes AS DECIMAL(38, 9)))::DOUBLE AS total_minutes,
           count(*) AS sessions
    FROM fact WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00' GROUP BY show_name
)
SELECT CAST(row_number() OVER (ORDER BY total_minutes DESC, show_name) AS INTEGER) AS rank, show_name,
       total_minutes, sessions
FROM per_show ORDER BY total_minutes DESC, show_name LIMIT 10
