WITH bounds AS (
    SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                   'Infinity'::DOUBLE]) AS le
)
SELECT 'requests' AS metric, method, path AS endpoint, status_code, NULL::DOUBLE AS le, count(*)::DOUBLE AS value
FROM request_log GROUP BY method, path, status_code
UNION ALL
SELECT 'duration_bucket', method, path, NULL::INTEGER, le, count(*) FILTER (WHERE response_time <= le)::DOUBLE
FROM request_log, bounds GROUP BY method, path, le
UNION ALL
SELECT 'duration_sum', method, path, NULL::INTEGER, NULL::DOUBLE, sum(response_time) FROM request_log GROUP BY 2, 3
UNION ALL
SELECT 'duration_count', method, path, NULL::INTEGER, NULL::DOUBLE, count(*)::DOUBLE FROM request_log GROUP BY 2, 3
