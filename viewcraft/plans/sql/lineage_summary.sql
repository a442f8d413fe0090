WITH src AS (
    SELECT dataset_name, count(*) AS source_count, list_sort(list(DISTINCT type)) AS source_types,
           max(updated_at) AS last_source
    FROM lineage_sources GROUP BY dataset_name
),
stp AS (
    SELECT dataset_name, count(*) AS step_count, list_sort(list(DISTINCT type)) AS step_types,
           sum(records_processed) AS processed, sum(records_failed) AS failed, max(executed_at) AS last_step
    FROM lineage_steps GROUP BY dataset_name
)
SELECT coalesce(src.dataset_name, stp.dataset_name) AS dataset_name, coalesce(source_count, 0) AS source_count,
       coalesce(source_types, []::VARCHAR[]) AS source_types, coalesce(step_count, 0) AS step_count,
       coalesce(step_types, []::VARCHAR[]) AS step_types,
       CAST(coalesce(processed, 0) AS BIGINT) AS total_records_processed,
       CAST(coalesce(failed, 0) AS BIGINT) AS total_records_failed,
       greatest(last_source, last_step) AS last_updated
FROM src FULL OUTER JOIN stp ON src.dataset_name = stp.dataset_name
