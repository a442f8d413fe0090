WITH /*session_fact*/, /*user_rollup*/,
per_status AS (SELECT retention_status, count(*) AS user_count FROM users GROUP BY retention_status)
SELECT retention_status, user_count,
       round(CAST(100 * user_count / sum(user_count) OVER () AS DECIMAL(38, 6)), 2)::DOUBLE AS percentage
FROM per_status
