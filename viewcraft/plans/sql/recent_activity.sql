WITH /*session_fact*/
SELECT CAST(row_number() OVER (ORDER BY watch_date DESC, event_id DESC, created_at DESC) AS INTEGER) AS rank,
       event_id, user_id, show_name, watch_duration_minutes, watch_date
FROM stg WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00'
ORDER BY watch_date DESC, event_id DESC, created_at DESC LIMIT 20
