WITH r AS (
    SELECT coalesce(user_id, client_ip) || ':' || path AS rate_key, path,
           date_trunc('minute', request_time) AS window_start
    FROM request_log
)
SELECT rate_key, path, window_start, count(*) AS requests,
       CAST(CASE path WHEN '/health' THEN 100 WHEN '/events' THEN 100 WHEN '/users' THEN 50
                      WHEN '/shows' THEN 50 WHEN '/analytics' THEN 30 ELSE 20 END AS INTEGER) AS rate_limit,
       count(*) > CASE path WHEN '/health' THEN 100 WHEN '/events' THEN 100 WHEN '/users' THEN 50
                            WHEN '/shows' THEN 50 WHEN '/analytics' THEN 30 ELSE 20 END AS over_limit
FROM r GROUP BY rate_key, path, window_start
