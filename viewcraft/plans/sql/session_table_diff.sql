WITH /*session_fact*/,
a AS (
    SELECT user_id, show_name, watch_date,
           CASE WHEN isnan(watch_duration_minutes) THEN NULL ELSE watch_duration_minutes END AS watch_duration_minutes,
           CASE WHEN isnan(engagement_score) THEN NULL ELSE engagement_score END AS engagement_score,
           CASE WHEN isnan(completion_rate) THEN NULL ELSE completion_rate END AS completion_rate
    FROM watch_sessions
),
b AS (
    SELECT user_id, show_name, watch_date, watch_duration_minutes, engagement_score, completion_rate FROM stg
)
SELECT 'a_minus_b' AS which, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT 'b_minus_a' AS which, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
