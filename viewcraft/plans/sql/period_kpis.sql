WITH /*session_fact*/
SELECT count(*) AS total_sessions, sum(watch_duration_minutes) / 60.0 AS total_hours,
       avg(engagement_score) AS avg_engagement, count(*) FILTER (WHERE is_binge_session = 1) AS binge_sessions,
       count(DISTINCT user_id) AS unique_users
FROM fact WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00'
