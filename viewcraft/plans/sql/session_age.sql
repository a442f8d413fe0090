SELECT event_id, created_at,
       CAST(date_diff('day', CAST(watch_date AS DATE), DATE '2024-04-01') AS INTEGER) AS days_since,
       CAST(date_diff('day', CAST(watch_date AS DATE) - CAST(dayofweek(watch_date) AS INTEGER),
                      DATE '2024-04-01' - CAST(dayofweek(DATE '2024-04-01') AS INTEGER)) / 7 AS INTEGER)
           AS weeks_since,
       CAST(12 * (2024 - year(watch_date)) + 4 - month(watch_date) AS INTEGER) AS months_since,
       CAST(watch_date AS DATE) >= DATE '2024-03-25' AND CAST(watch_date AS DATE) < DATE '2024-04-01'
           AS in_last_7_days,
       CAST(watch_date AS DATE) = DATE '2024-03-31' AS is_yesterday
FROM watch_sessions
