WITH /*session_fact*/
SELECT event_id, user_id, show_name, watch_date,
       least(100.0, 50 + 0.1 * watch_duration_minutes + 0.3 * completion_rate + 10 * is_binge_session)
           AS capped_engagement
FROM stg
