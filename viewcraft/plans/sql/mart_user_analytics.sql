WITH /*session_fact*/, /*user_rollup*/
SELECT user_id, total_sessions, total_watch_time_minutes, avg_session_duration, avg_engagement_score,
       avg_completion_rate, total_binge_sessions, binge_session_ratio, unique_shows_watched, days_active,
       activity_status, watch_intensity, engagement_level, watch_time_percentile, engagement_percentile,
       binge_percentile, sessions_last_7_days, watch_time_last_7_days, engagement_last_7_days,
       sessions_last_30_days, watch_time_last_30_days, top_shows, most_common_watch_hour, most_common_watch_day,
       first_watch_date, last_watch_date, days_since_last_watch, avg_rolling_engagement, avg_rolling_duration,
       avg_binge_sessions_per_week, retention_status
FROM users
