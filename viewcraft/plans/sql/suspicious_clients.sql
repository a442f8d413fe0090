WITH s AS (
    SELECT client_ip, request_id, request_time,
           row_number() OVER (PARTITION BY client_ip ORDER BY request_time, request_id) AS n
    FROM request_log WHERE user_agent IS NULL OR user_agent = '' OR user_agent = 'python-requests'
),
b AS (SELECT client_ip, request_id AS blocked_request_id, request_time AS blocked_at FROM s WHERE n = 11)
SELECT b.client_ip, blocked_request_id, blocked_at, count(*) AS rejected_requests
FROM b JOIN request_log l ON l.client_ip = b.client_ip
 AND (l.request_time > b.blocked_at OR (l.request_time = b.blocked_at AND l.request_id >= b.blocked_request_id))
GROUP BY 1, 2, 3
