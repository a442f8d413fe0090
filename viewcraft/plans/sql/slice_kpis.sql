WITH /*session_fact*/
SELECT count(*) AS total_sessions, sum(watch_duration_minutes) / 60.0 AS total_hours,
       avg(engagement_score) AS avg_engagement, count(*) FILTER (WHERE is_binge_session = 1) AS binge_sessions
FROM fact WHERE CAST(watch_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
