WITH /*session_fact*/
SELECT show_name, count(*) AS total_sessions, sum(watch_duration_minutes) / 60.0 AS total_hours,
       avg(engagement_score) AS avg_engagement, count(*) FILTER (WHERE is_binge_session = 1) AS binge_sessions,
       avg(completion_rate) AS avg_completion_rate, count(DISTINCT user_id) AS unique_viewers
FROM fact WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00' GROUP BY show_name
