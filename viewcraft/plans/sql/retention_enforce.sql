WITH stored AS (
  SELECT 'user_watch_sessions' AS dataset_name, watch_date AS t FROM watch_sessions
  UNION ALL SELECT 'stream_watch_events', broker_time FROM watch_events
  UNION ALL SELECT 'request_audit', request_time FROM request_log
), limits AS (SELECT dataset_name, MIN(retention_days) AS retention_days FROM data_policies GROUP BY dataset_name),
aged AS (
  SELECT dataset_name, retention_days, t,
    COALESCE(t < TIMESTAMP '2024-04-01' - retention_days * INTERVAL 1 DAY, FALSE) AS expired
  FROM stored LEFT JOIN limits USING (dataset_name)
)
SELECT dataset_name, retention_days, COUNT(*) FILTER (expired) AS rows_removed, COUNT(*) FILTER (NOT expired) AS rows_kept,
  MIN(t) FILTER (NOT expired) AS oldest_kept
FROM aged GROUP BY dataset_name, retention_days
