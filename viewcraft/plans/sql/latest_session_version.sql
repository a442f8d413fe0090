SELECT event_id, user_id, show_name, watch_duration_minutes, watch_date, engagement_score, completion_rate, created_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY event_id
        ORDER BY created_at DESC NULLS LAST, user_id DESC NULLS LAST, show_name DESC NULLS LAST,
                 watch_duration_minutes DESC NULLS LAST, watch_date DESC NULLS LAST, engagement_score DESC NULLS LAST,
                 completion_rate DESC NULLS LAST
    ) AS rn
    FROM watch_sessions
) WHERE rn = 1
