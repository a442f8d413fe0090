WITH /*session_fact*/
SELECT user_id, count(*) FILTER (WHERE is_binge_session = 1) AS binge_sessions, count(*) AS total_sessions,
       count(*) FILTER (WHERE is_binge_session = 1) / count(*) AS binge_ratio
FROM fact GROUP BY user_id
