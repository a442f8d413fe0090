WITH /*session_fact*/
SELECT event_id, created_at, user_id, show_name, watch_date, watch_duration_minutes, engagement_score,
       completion_rate, is_binge_session, watch_date_only, watch_hour, day_of_week, day_name, month, quarter,
       year, processed_at
FROM stg
