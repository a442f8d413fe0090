WITH latest AS (
    SELECT show_name, max(watch_date) FILTER (WHERE watch_date <= TIMESTAMP '2024-04-01 00:00:00') AS latest_watch
    FROM watch_sessions WHERE show_name IS NOT NULL GROUP BY show_name
)
SELECT show_name, latest_watch FROM latest
WHERE latest_watch IS NULL OR latest_watch < TIMESTAMP '2024-03-02 00:00:00'
