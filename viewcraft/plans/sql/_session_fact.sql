stg AS (
    SELECT
        event_id, created_at, user_id, show_name, watch_date,
        coalesce(CASE WHEN isnan(watch_duration_minutes) THEN NULL ELSE watch_duration_minutes END, 0.0)
            AS watch_duration_minutes,
        coalesce(engagement_score, 0.0) AS engagement_score,
        coalesce(completion_rate, 0.0) AS completion_rate,
        CASE WHEN NOT isnan(watch_duration_minutes) AND watch_duration_minutes >= 120 THEN 1 ELSE 0 END
            AS is_binge_session,
        CAST(watch_date AS DATE) AS watch_date_only,
        hour(watch_date) AS watch_hour,
        dayofweek(watch_date) AS day_of_week,
        strftime(watch_date, '%a') AS day_name,
        month(watch_date) AS month,
        quarter(watch_date) AS quarter,
        year(watch_date) AS year,
        TIMESTAMP '2024-04-01 00:00:00' AS processed_at
    FROM watch_sessions
    WHERE user_id IS NOT NULL AND show_name IS NOT NULL AND watch_date IS NOT NULL
),
win AS (
    SELECT
        *,
        sum(watch_duration_minutes) OVER (
            PARTITION BY user_id ORDER BY watch_date, event_id, created_at, show_name, watch_duration_minutes, engagement_score, completion_rate
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_watch_time,
        row_number() OVER (PARTITION BY user_id ORDER BY watch_date, event_id, created_at, show_name, watch_duration_minutes, engagement_score, completion_rate) AS session_number,
        avg(engagement_score) OVER (
            PARTITION BY user_id ORDER BY watch_date, event_id, created_at, show_name, watch_duration_minutes, engagement_score, completion_rate
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_engagement_7sessions,
        avg(watch_duration_minutes) OVER (
            PARTITION BY user_id ORDER BY watch_date, event_id, created_at, show_name, watch_duration_minutes, engagement_score, completion_rate
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_avg_duration_7sessions,
        sum(is_binge_session) OVER (
            PARTITION BY user_id ORDER BY watch_date, event_id, created_at, show_name, watch_duration_minutes, engagement_score, completion_rate
            ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS binge_sessions_last_7,
        lag(watch_date) OVER (PARTITION BY user_id ORDER BY watch_date, event_id, created_at, show_name, watch_duration_minutes, engagement_score, completion_rate)
            AS previous_session_date
    FROM stg
),
fact AS (
    SELECT
        *,
        date_diff('hour', date_trunc('hour', previous_session_date), date_trunc('hour', watch_date))
            AS hours_since_last_session,
        CASE WHEN rolling_avg_engagement_7sessions >= 80 THEN 'High Engagement'
             WHEN rolling_avg_engagement_7sessions >= 60 THEN 'Medium Engagement'
             ELSE 'Low Engagement' END AS engagement_segment,
        CASE WHEN binge_sessions_last_7 >= 3 THEN 'Binge Watcher'
             WHEN binge_sessions_last_7 >= 1 THEN 'Occasional Binge'
             ELSE 'Regular Watcher' END AS binge_segment,
        CASE WHEN date_diff('hour', date_trunc('hour', previous_session_date), date_trunc('hour', watch_date)) <= 24
                 THEN 'Daily User'
             WHEN date_diff('hour', date_trunc('hour', previous_session_date), date_trunc('hour', watch_date)) <= 168
                 THEN 'Weekly User'
             ELSE 'Occasional User' END AS frequency_segment
    FROM win
)
