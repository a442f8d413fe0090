SELECT
    (100.0 * count(event_id) / count(*) + 100.0 * count(user_id) / count(*) + 100.0 * count(show_name) / count(*)
     + 100.0 * count(*) FILTER (WHERE watch_duration_minutes IS NOT NULL AND NOT isnan(watch_duration_minutes)) / count(*)
     + 100.0 * count(watch_date) / count(*)
     + 100.0 * count(*) FILTER (WHERE engagement_score IS NOT NULL AND NOT isnan(engagement_score)) / count(*)
     + 100.0 * count(*) FILTER (WHERE completion_rate IS NOT NULL AND NOT isnan(completion_rate)) / count(*)
     + 100.0 * count(created_at) / count(*)) / 8 AS avg_completeness,
    100.0 * count(*) FILTER (WHERE watch_duration_minutes > 0 AND NOT isnan(watch_duration_minutes)) / count(*)
        AS positive_minutes_pct,
    count(DISTINCT user_id) AS unique_users,
    CAST(floor(epoch_us(TIMESTAMP '2024-04-01 00:00:00' - max(watch_date)) / 86400000000.0) AS INTEGER)
        AS days_since_latest
FROM watch_sessions
