WITH /*session_fact*/
SELECT show_name, avg(completion_rate) AS avg_completion_rate, count(*) AS views FROM fact GROUP BY show_name
