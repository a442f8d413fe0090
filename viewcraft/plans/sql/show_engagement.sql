WITH /*session_fact*/
SELECT show_name, avg(engagement_score) AS avg_engagement, avg(watch_duration_minutes) AS avg_duration,
       count(*) AS sessions
FROM fact GROUP BY show_name
