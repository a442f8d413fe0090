WITH /*session_fact*/
SELECT isodow(watch_date) AS weekday_number, strftime(watch_date, '%A') AS day_name, count(*) AS sessions,
       count(*) FILTER (WHERE is_binge_session = 1) AS binge_sessions
FROM fact GROUP BY 1, 2
