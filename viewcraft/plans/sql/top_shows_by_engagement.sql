WITH /*session_fact*/,
per_show AS (
    SELECT show_name, avg(CAST(engagement_score AS DECIMAL(38, 9)))::DOUBLE AS avg_engagement, count(*) AS sessions
    FROM fact GROUP BY show_name
)
SELECT CAST(row_number() OVER (ORDER BY avg_engagement DESC, show_name) AS INTEGER) AS rank, show_name,
       avg_engagement, sessions
FROM per_show ORDER BY avg_engagement DESC, show_name LIMIT 10
