WITH /*session_fact*/, /*user_rollup*/
SELECT CAST(row_number() OVER (ORDER BY avg_engagement_score DESC, user_id) AS INTEGER) AS rank, user_id,
       avg_engagement_score, total_watch_time_minutes, total_sessions, total_binge_sessions, engagement_level
FROM users ORDER BY avg_engagement_score DESC, user_id LIMIT 20
