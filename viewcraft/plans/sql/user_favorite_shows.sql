WITH /*session_fact*/,
pairs AS (
    SELECT user_id, show_name, count(*) AS sessions, sum(watch_duration_minutes) / 60.0 AS total_hours,
           avg(engagement_score) AS avg_engagement
    FROM fact WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00' GROUP BY user_id, show_name
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY sessions DESC, show_name) AS INTEGER) AS rank
    FROM pairs
)
SELECT user_id, rank, show_name, sessions, total_hours, avg_engagement FROM ranked WHERE rank <= 10
