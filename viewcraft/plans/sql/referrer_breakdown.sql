WITH s AS (
    SELECT replace(replace(replace(referrer, 'android-app://', ''), 'http://', ''), 'https://', '') AS r,
           referrer FROM request_log WHERE referrer IS NOT NULL
),
p AS (
    SELECT split_part(split_part(r, '/', 1), '?', 1) AS host,
           CASE WHEN strpos(r, '/') > 0 THEN split_part(substr(r, strpos(r, '/') + 1), '?', 1) ELSE '' END AS path,
           nullif(regexp_extract(referrer, 'utm_source=([^&]*)', 1), '') AS utm_source
    FROM s
)
SELECT host, count(*) AS requests, count(DISTINCT path) AS distinct_paths,
       count(*) FILTER (WHERE utm_source IS NOT NULL) AS tagged_requests
FROM p GROUP BY host
