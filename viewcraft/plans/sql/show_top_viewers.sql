WITH /*session_fact*/,
pairs AS (
    SELECT show_name, user_id, count(*) AS sessions, sum(watch_duration_minutes) / 60.0 AS total_hours,
           avg(engagement_score) AS avg_engagement
    FROM fact WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00' GROUP BY show_name, user_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY show_name ORDER BY sessions DESC, user_id) AS INTEGER) AS rank
    FROM pairs
)
SELECT show_name, rank, user_id, sessions, total_hours, avg_engagement FROM ranked WHERE rank <= 10
