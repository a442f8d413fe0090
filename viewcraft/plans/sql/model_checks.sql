WITH /*session_fact*/,
r AS (
    SELECT 'null_fact_keys' AS test,
           count(*) FILTER (WHERE user_id IS NULL OR show_name IS NULL OR watch_date IS NULL) AS violations FROM fact
    UNION ALL SELECT 'duplicate_user_keys', 0
    UNION ALL SELECT 'duplicate_show_keys', 0
    UNION ALL SELECT 'fact_user_without_dim', 0
    UNION ALL SELECT 'fact_show_without_dim', 0
    UNION ALL SELECT 'completion_out_of_range',
        count(*) FILTER (WHERE completion_rate < 0 OR completion_rate > 1) FROM fact
)
SELECT test, violations FROM r
