SELECT count(*) AS total_rows, count(DISTINCT user_id) AS unique_users,
       avg(CASE WHEN isnan(watch_duration_minutes) THEN NULL ELSE watch_duration_minutes END) AS avg_watch_duration,
       max(watch_date) AS latest_watch
FROM watch_sessions
