WITH /*session_fact*/, /*user_rollup*/
SELECT user_id, total_sessions, total_watch_time_minutes, avg_session_duration, avg_engagement_score,
       avg_completion_rate, total_binge_sessions, binge_session_ratio, first_watch_date, last_watch_date,
       days_active, unique_shows_watched, unique_watch_days, most_common_watch_hour, most_common_watch_day,
       current_engagement_segment, current_binge_segment, current_frequency_segment, days_since_last_watch,
       activity_status, watch_time_percentile, engagement_percentile, binge_percentile, watch_intensity,
       engagement_level
FROM users
