SELECT event_id, created_at,
       CASE WHEN isnan(watch_duration_minutes) OR isnan(completion_rate) THEN NULL
            ELSE round(CAST((CAST(watch_duration_minutes AS DECIMAL(18, 4))
                             + 120 * CAST(completion_rate AS DECIMAL(18, 6))) / 300 AS DECIMAL(38, 9)), 3)::DOUBLE
       END AS blended_engagement
FROM watch_sessions
