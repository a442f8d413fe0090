WITH landed AS (
  SELECT line_no, source_file, user_id, show_name, platform IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None', 'n/a', '<NA>') AS no_platform,
    platform, TRY_CAST(watch_duration_minutes AS DOUBLE) AS watch_duration_minutes,
    TRY_CAST(replace(watch_date, 'T', ' ') AS TIMESTAMP) AS watch_date
  FROM session_csv_rows
  WHERE user_id NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None', 'n/a', '<NA>')
    AND show_name NOT IN ('', 'NA', 'N/A', 'null', 'NULL', 'NaN', 'nan', 'None', 'n/a', '<NA>')
    AND regexp_full_match(watch_duration_minutes, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
    AND regexp_full_match(watch_date, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
)
SELECT line_no, source_file, user_id, show_name, watch_duration_minutes, watch_date,
  CASE WHEN NOT no_platform THEN platform END AS platform,
  least(watch_duration_minutes / 60, 1) AS completion_rate, watch_duration_minutes > 180 AS is_binge_session
FROM landed WHERE watch_duration_minutes IS NOT NULL AND watch_date IS NOT NULL
