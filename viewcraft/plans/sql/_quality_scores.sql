scores AS (
    SELECT
        100.0 * count(event_id) / count(*) AS c_event_id,
        100.0 * count(user_id) / count(*) AS c_user_id,
        100.0 * count(show_name) / count(*) AS c_show_name,
        100.0 * count(*) FILTER (WHERE watch_duration_minutes IS NOT NULL AND NOT isnan(watch_duration_minutes))
            / count(*) AS c_watch_duration_minutes,
        100.0 * count(watch_date) / count(*) AS c_watch_date,
        100.0 * count(*) FILTER (WHERE engagement_score IS NOT NULL AND NOT isnan(engagement_score))
            / count(*) AS c_engagement_score,
        100.0 * count(*) FILTER (WHERE completion_rate IS NOT NULL AND NOT isnan(completion_rate))
            / count(*) AS c_completion_rate,
        100.0 * count(created_at) / count(*) AS c_created_at,
        100.0 * count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> '') / count(*) AS a_user_id,
        100.0 * count(*) FILTER (WHERE watch_duration_minutes > 0 AND watch_duration_minutes <= 1440
                                 AND NOT isnan(watch_duration_minutes)) / count(*) AS a_watch_duration_minutes,
        100.0 * count(*) FILTER (WHERE watch_date >= TIMESTAMP '2023-04-01 00:00:00'
                                 AND watch_date <= TIMESTAMP '2025-04-01 00:00:00') / count(*) AS a_watch_date,
        100.0 * count(user_id) / count(*) AS k_user_id,
        100.0 AS k_watch_duration_minutes,
        100.0 * (SELECT count(*) FROM (SELECT DISTINCT * FROM watch_sessions)) / count(*) AS u_rows,
        100.0 * count(DISTINCT user_id) / count(*) AS u_user_id,
        100.0 * count(*) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-31 00:00:00') / count(*) AS t_within_24h,
        100.0 * count(*) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00') / count(*) AS t_within_30d
    FROM watch_sessions
),
report AS (
    SELECT 'completeness' AS aspect, 'event_id' AS field, c_event_id AS score FROM scores
    UNION ALL SELECT 'completeness', 'user_id', c_user_id FROM scores
    UNION ALL SELECT 'completeness', 'show_name', c_show_name FROM scores
    UNION ALL SELECT 'completeness', 'watch_duration_minutes', c_watch_duration_minutes FROM scores
    UNION ALL SELECT 'completeness', 'watch_date', c_watch_date FROM scores
    UNION ALL SELECT 'completeness', 'engagement_score', c_engagement_score FROM scores
    UNION ALL SELECT 'completeness', 'completion_rate', c_completion_rate FROM scores
    UNION ALL SELECT 'completeness', 'created_at', c_created_at FROM scores
    UNION ALL SELECT 'accuracy', 'user_id', a_user_id FROM scores
    UNION ALL SELECT 'accuracy', 'watch_duration_minutes', a_watch_duration_minutes FROM scores
    UNION ALL SELECT 'accuracy', 'watch_date', a_watch_date FROM scores
    UNION ALL SELECT 'consistency', 'user_id', k_user_id FROM scores
    UNION ALL SELECT 'consistency', 'watch_duration_minutes', k_watch_duration_minutes FROM scores
    UNION ALL SELECT 'uniqueness', 'rows', u_rows FROM scores
    UNION ALL SELECT 'uniqueness', 'user_id', u_user_id FROM scores
    UNION ALL SELECT 'timeliness', 'within_24h', t_within_24h FROM scores
    UNION ALL SELECT 'timeliness', 'within_30d', t_within_30d FROM scores
),
full_report AS (
    SELECT aspect, field, score FROM report
    UNION ALL
    SELECT 'overall', 'all',
           0.25 * avg(score) FILTER (WHERE aspect = 'completeness') + 0.30 * avg(score) FILTER (WHERE aspect = 'accuracy')
           + 0.20 * avg(score) FILTER (WHERE aspect = 'consistency')
           + 0.15 * avg(score) FILTER (WHERE aspect = 'uniqueness')
           + 0.10 * avg(score) FILTER (WHERE aspect = 'timeliness')
    FROM report
)
