WITH /*session_fact*/, /*show_rollup*/
SELECT show_name, total_views, unique_viewers, total_watch_time_minutes, avg_watch_duration, avg_engagement_score,
       avg_completion_rate, total_binge_sessions, binge_session_ratio, first_watched_date, last_watched_date,
       days_in_catalog, avg_views_per_viewer, avg_watch_time_per_viewer, unique_watch_days, avg_daily_views,
       most_common_watch_hour, most_common_watch_day, days_since_last_view, views_percentile,
       engagement_percentile, binge_percentile, popularity_category, engagement_level, binge_category,
       trend_status
FROM shows
