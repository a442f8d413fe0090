SELECT s.show_name, count(*) AS affected_rows, 'Low' AS severity
FROM watch_sessions s
WHERE s.show_name IS NULL OR s.show_name NOT IN (SELECT show_name FROM show_catalog WHERE show_name IS NOT NULL)
GROUP BY s.show_name
