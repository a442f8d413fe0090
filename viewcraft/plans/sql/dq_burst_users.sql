SELECT user_id, date_trunc('hour', watch_date) AS hour_start, count(*) AS sessions, 'Medium' AS severity
FROM watch_sessions WHERE user_id IS NOT NULL AND watch_date IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 10
