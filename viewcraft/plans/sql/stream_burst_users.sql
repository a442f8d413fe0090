WITH msgs AS (
    SELECT DISTINCT ON (msg_partition, msg_offset) msg_partition, msg_offset, message_value AS v
    FROM watch_events
),
typed AS (
    SELECT *,
           CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN 1 ELSE 0 END AS is_object
    FROM msgs
),
parsed AS (
    SELECT msg_partition, msg_offset,
           json_extract_string(v, '$.user_id') AS user_id,
           json_type(v, '$.user_id') AS user_t,
           json_type(v, '$.show_name') AS show_t,
           json_type(v, '$.watch_duration_minutes') AS minutes_t,
           json_extract_string(v, '$.watch_duration_minutes') AS minutes_text,
           json_type(v, '$.watch_date') AS date_t,
           json_extract_string(v, '$.watch_date') AS date_text
    FROM typed WHERE is_object = 1
),
valid AS (
    SELECT user_id, TRY_CAST(replace(date_text, 'T', ' ') AS TIMESTAMP) AS watch_date
    FROM parsed
    WHERE user_t = 'VARCHAR' AND show_t = 'VARCHAR'
      AND (minutes_t IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           OR (minutes_t = 'VARCHAR'
               AND regexp_full_match(minutes_text, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')))
      AND date_t = 'VARCHAR'
      AND regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
      AND TRY_CAST(replace(date_text, 'T', ' ') AS TIMESTAMP) IS NOT NULL
)
SELECT user_id, date_trunc('hour', watch_date) AS window_start,
       date_trunc('hour', watch_date) + INTERVAL 1 HOUR AS window_end, count(*) AS sessions
FROM valid GROUP BY 1, 2 HAVING count(*) > 10
