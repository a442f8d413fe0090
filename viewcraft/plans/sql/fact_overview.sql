WITH /*session_fact*/
SELECT count(DISTINCT user_id) AS total_users, count(*) AS total_sessions,
       sum(watch_duration_minutes) AS total_watch_time, avg(engagement_score) AS avg_engagement,
       count(*) FILTER (WHERE is_binge_session = 1) AS binge_sessions,
       round(CAST(100 * count(*) FILTER (WHERE is_binge_session = 1) / count(*) AS DECIMAL(38, 6)), 2)::DOUBLE
           AS binge_percentage
FROM fact
