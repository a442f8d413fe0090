WITH /*session_fact*/
SELECT watch_hour, count(*) AS sessions, avg(watch_duration_minutes) AS avg_duration
FROM fact GROUP BY watch_hour
