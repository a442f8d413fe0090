WITH /*session_fact*/
SELECT event_id, user_id, show_name, watch_date, watch_duration_minutes, engagement_score, completion_rate,
       is_binge_session, cumulative_watch_time, session_number, rolling_avg_engagement_7sessions,
       rolling_avg_duration_7sessions, binge_sessions_last_7, previous_session_date, hours_since_last_session,
       engagement_segment, binge_segment, frequency_segment
FROM fact
