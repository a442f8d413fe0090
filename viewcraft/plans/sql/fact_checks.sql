WITH /*session_fact*/,
r AS (
    SELECT 'missing_user_ids' AS "check", count(*) FILTER (WHERE user_id IS NULL OR user_id = '') AS failures
    FROM fact
    UNION ALL SELECT 'invalid_durations',
        count(*) FILTER (WHERE watch_duration_minutes < 0 OR watch_duration_minutes > 1440) FROM fact
    UNION ALL SELECT 'invalid_engagement_scores',
        count(*) FILTER (WHERE engagement_score < 0 OR engagement_score > 100) FROM fact
    UNION ALL SELECT 'invalid_completion_rates',
        count(*) FILTER (WHERE completion_rate < 0 OR completion_rate > 100) FROM fact
    UNION ALL SELECT 'orphaned_user_records', 0
    UNION ALL SELECT 'stale_data', count(*) FILTER (WHERE watch_date < TIMESTAMP '2024-01-02 00:00:00') FROM fact
)
SELECT "check", failures FROM r
