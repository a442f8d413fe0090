WITH pol AS (
    SELECT dataset_name, count(*) AS policy_count, list_sort(list(policy_name)) AS policy_names,
           min(retention_days) AS min_retention_days
    FROM data_policies GROUP BY dataset_name
),
acc AS (SELECT dataset_name, count(*) AS access_count, max(access_time) AS last_access FROM access_log GROUP BY 1),
past AS (
    SELECT count(*) AS n FROM watch_sessions, pol
    WHERE pol.dataset_name = 'user_watch_sessions' AND pol.min_retention_days IS NOT NULL
      AND watch_date < TIMESTAMP '2024-04-01 00:00:00' - to_days(pol.min_retention_days)
)
SELECT pol.dataset_name, policy_count, policy_names, coalesce(access_count, 0) AS access_count, last_access,
       (pol.dataset_name IN (SELECT dataset_name FROM lineage_sources)
        AND pol.dataset_name IN (SELECT dataset_name FROM lineage_steps)) AS has_lineage,
       CAST(min_retention_days AS INTEGER) AS min_retention_days,
       CASE WHEN pol.dataset_name = 'user_watch_sessions' THEN (SELECT n FROM past) END AS rows_past_retention
FROM pol LEFT JOIN acc ON pol.dataset_name = acc.dataset_name
