SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-31 00:00:00') AS rows_last_day,
       count(*) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00') AS rows_last_week,
       min(watch_date) AS earliest_watch, max(watch_date) AS latest_watch
FROM watch_sessions
