WITH /*session_fact*/,
per_user AS (
    SELECT user_id, avg(CAST(engagement_score AS DECIMAL(38, 9)))::DOUBLE AS avg_engagement,
           count(*) AS sessions, count(*) FILTER (WHERE is_binge_session = 1) AS binge_sessions
    FROM fact GROUP BY user_id HAVING count(*) > 5
)
SELECT row_number() OVER (ORDER BY avg_engagement DESC, user_id) AS rank, user_id, avg_engagement, sessions,
       binge_sessions
FROM per_user
