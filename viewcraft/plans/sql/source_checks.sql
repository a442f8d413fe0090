WITH t AS (
    SELECT user_id, show_name, watch_date,
           CASE WHEN isnan(watch_duration_minutes) THEN NULL ELSE watch_duration_minutes END AS m,
           CASE WHEN isnan(engagement_score) THEN NULL ELSE engagement_score END AS e,
           CASE WHEN isnan(completion_rate) THEN NULL ELSE completion_rate END AS c
    FROM watch_sessions
),
r AS (
    SELECT 'not_null_user_id' AS test, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM t
    UNION ALL SELECT 'not_null_show_name', count(*) FILTER (WHERE show_name IS NULL) FROM t
    UNION ALL SELECT 'not_null_watch_duration_minutes', count(*) FILTER (WHERE m IS NULL) FROM t
    UNION ALL SELECT 'not_null_watch_date', count(*) FILTER (WHERE watch_date IS NULL) FROM t
    UNION ALL SELECT 'unique_user_id',
        (SELECT count(*) FROM (SELECT user_id FROM t WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
    UNION ALL SELECT 'range_watch_duration_minutes', count(*) FILTER (WHERE m < 0 OR m > 1440) FROM t
    UNION ALL SELECT 'range_engagement_score', count(*) FILTER (WHERE e < 0 OR e > 100) FROM t
    UNION ALL SELECT 'range_completion_rate', count(*) FILTER (WHERE c < 0 OR c > 100) FROM t
)
SELECT test, failures, failures = 0 AS passed FROM r
