SELECT CAST(d AS DATE) AS watch_day
FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT DISTINCT CAST(watch_date AS DATE) FROM watch_sessions WHERE watch_date IS NOT NULL)
