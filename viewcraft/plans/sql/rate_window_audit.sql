WITH r AS (
    SELECT request_id, request_time, path, coalesce(user_id, client_ip) || ':' || path AS rate_key,
           CAST(CASE path WHEN '/health' THEN 100 WHEN '/events' THEN 100 WHEN '/users' THEN 50
                          WHEN '/shows' THEN 50 WHEN '/analytics' THEN 30 ELSE 20 END AS INTEGER) AS rate_limit
    FROM request_log
),
c AS (
    SELECT a.request_id, a.rate_key, a.rate_limit,
           count(b.request_id) AS prior_requests
    FROM r a LEFT JOIN r b
      ON a.rate_key = b.rate_key
     AND b.request_time > a.request_time - INTERVAL 60 SECOND
     AND (b.request_time < a.request_time OR (b.request_time = a.request_time AND b.request_id < a.request_id))
    GROUP BY a.request_id, a.rate_key, a.rate_limit
)
SELECT request_id, rate_key, rate_limit, prior_requests, prior_requests < rate_limit AS allowed,
       CAST(greatest(0, rate_limit - prior_requests) AS INTEGER) AS remaining
FROM c
