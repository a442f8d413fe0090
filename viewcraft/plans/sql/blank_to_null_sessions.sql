SELECT event_id, nullif(user_id, '') AS user_id, nullif(show_name, '') AS show_name, watch_duration_minutes,
       watch_date, engagement_score, completion_rate, created_at
FROM watch_sessions
