WITH s AS (
  SELECT show_name, user_id, event_id, watch_date, MIN(watch_date) OVER (PARTITION BY show_name, user_id) AS first_date
  FROM watch_sessions WHERE user_id IS NOT NULL AND show_name IS NOT NULL AND watch_date IS NOT NULL
), n AS (
  SELECT show_name, user_id, COUNT(DISTINCT event_id) AS sessions
  FROM s WHERE watch_date <= first_date + INTERVAL 24 HOUR GROUP BY show_name, user_id
)
SELECT show_name, COUNT(*) AS viewers, COUNT(*) FILTER (sessions = 1) AS viewers_1_session,
  COUNT(*) FILTER (sessions BETWEEN 2 AND 4) AS viewers_2_to_4_sessions,
  COUNT(*) FILTER (sessions >= 5) AS viewers_5_plus_sessions
FROM n GROUP BY show_name
