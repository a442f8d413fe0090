WITH /*session_fact*/, /*show_rollup*/
SELECT show_name, total_views, unique_viewers, total_watch_time_minutes, avg_watch_duration, avg_engagement_score,
       avg_completion_rate, total_binge_sessions, binge_session_ratio, avg_views_per_viewer,
       avg_watch_time_per_viewer, avg_daily_views, popularity_category, engagement_level, binge_category,
       trend_status, views_last_7_days, unique_viewers_last_7_days, engagement_last_7_days, views_last_30_days,
       unique_viewers_last_30_days, most_common_watch_hour, most_common_watch_day, first_watched_date,
       last_watched_date, days_in_catalog, days_since_last_view, total_unique_viewers, avg_sessions_per_viewer,
       avg_viewer_engagement, avg_viewer_duration, avg_binge_sessions_per_viewer, content_stickiness
FROM shows
