WITH types AS (SELECT access_type, COUNT(*) AS n FROM access_log WHERE access_type IS NOT NULL GROUP BY access_type),
requests AS (
  SELECT request_id - LAG(request_id) OVER w AS step, request_time <= LAG(request_time) OVER w AS back
  FROM request_log WINDOW w AS (ORDER BY request_id)
), steps AS (
  SELECT executed_at + CAST(ROUND(duration_seconds * 1e6) AS BIGINT) * INTERVAL 1 MICROSECOND
    > LEAD(executed_at) OVER (PARTITION BY dataset_name ORDER BY executed_at, step_id) AS late
  FROM lineage_steps
)
SELECT 'runtime_positive' AS check_name, 'show_catalog' AS table_name, COUNT(*) AS failures FROM show_catalog WHERE episode_minutes <= 0
UNION ALL SELECT 'title_length', 'show_catalog', COUNT(*) FROM show_catalog WHERE LENGTH(show_name) NOT BETWEEN 1 AND 200
UNION ALL SELECT 'access_type_known', 'access_log', COUNT(*) FROM access_log
  WHERE access_type IS NULL OR access_type NOT IN ('read', 'write', 'export', 'delete')
UNION ALL SELECT 'access_has_policy', 'access_log', COUNT(*) FROM access_log
  WHERE NOT EXISTS (SELECT 1 FROM data_policies p WHERE p.dataset_name = access_log.dataset_name)
UNION ALL SELECT 'access_mostly_read', 'access_log',
  CAST(COALESCE(MAX(n), 0) > COALESCE(MAX(n) FILTER (access_type = 'read'), 0) AS BIGINT) FROM types
UNION ALL SELECT 'path_rooted', 'request_log', COUNT(*) FROM request_log WHERE NOT starts_with(path, '/')
UNION ALL SELECT 'methods_known', 'request_log', COUNT(DISTINCT method) FROM request_log WHERE method NOT IN ('GET', 'POST', 'OPTIONS')
UNION ALL SELECT 'request_id_sequential', 'request_log', COUNT(*) FROM requests WHERE step <> 1
UNION ALL SELECT 'request_time_rising', 'request_log', COUNT(*) FROM requests WHERE back
UNION ALL SELECT 'update_after_creation', 'lineage_sources', COUNT(*) FROM lineage_sources WHERE updated_at < created_at
UNION ALL SELECT 'steps_exclusive', 'lineage_steps', COUNT(*) FROM steps WHERE late
UNION ALL SELECT 'fewer_sources', 'lineage_sources',
  CAST((SELECT COUNT(*) FROM lineage_sources) >= (SELECT COUNT(*) FROM lineage_steps) AS BIGINT)
