WITH landed AS (
    SELECT line_no, source_file,
           CASE WHEN user_id IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None', 'n/a', '<NA>') THEN NULL
                ELSE user_id END AS user_id,
           CASE WHEN show_name IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None', 'n/a', '<NA>') THEN NULL
                ELSE show_name END AS show_name,
           CASE WHEN regexp_full_match(watch_duration_minutes, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(watch_duration_minutes AS DOUBLE) END AS watch_duration_minutes,
           CASE WHEN regexp_full_match(watch_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
                THEN TRY_CAST(replace(watch_date, 'T', ' ') AS TIMESTAMP) END AS watch_date,
           CASE WHEN platform IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None', 'n/a', '<NA>') THEN NULL
                ELSE platform END AS platform
    FROM session_csv_rows
)
SELECT 'watch_sessions' AS source_relation, event_id, NULL::BIGINT AS line_no, NULL::VARCHAR AS source_file, user_id,
       show_name, watch_duration_minutes, watch_date, engagement_score, completion_rate, created_at,
       NULL::VARCHAR AS platform
FROM watch_sessions
UNION ALL
SELECT 'session_csv_rows', NULL, line_no, source_file, user_id, show_name, watch_duration_minutes, watch_date, NULL,
       NULL, NULL, platform
FROM landed
