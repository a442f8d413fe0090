WITH /*session_fact*/, /*user_rollup*/
SELECT engagement_level, count(*) AS user_count FROM users GROUP BY engagement_level
