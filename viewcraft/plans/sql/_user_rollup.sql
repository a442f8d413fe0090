hour_counts AS (
    SELECT user_id, watch_hour, count(*) AS n FROM fact GROUP BY user_id, watch_hour
),
day_counts AS (
    SELECT user_id, day_name, count(*) AS n FROM fact GROUP BY user_id, day_name
),
peaks AS (
    SELECT h.user_id, h.most_common_watch_hour, d.most_common_watch_day
    FROM (SELECT user_id, first(watch_hour ORDER BY n DESC, watch_hour) AS most_common_watch_hour
          FROM hour_counts GROUP BY user_id) h
    JOIN (SELECT user_id, first(day_name ORDER BY n DESC, day_name) AS most_common_watch_day
          FROM day_counts GROUP BY user_id) d USING (user_id)
),
agg AS (
    SELECT
        user_id,
        count(*) AS total_sessions,
        sum(CAST(watch_duration_minutes AS DECIMAL(38, 9)))::DOUBLE AS total_watch_time_minutes,
        avg(CAST(watch_duration_minutes AS DECIMAL(38, 9)))::DOUBLE AS avg_session_duration,
        avg(CAST(engagement_score AS DECIMAL(38, 9)))::DOUBLE AS avg_engagement_score,
        avg(CAST(completion_rate AS DECIMAL(38, 9)))::DOUBLE AS avg_completion_rate,
        sum(is_binge_session) AS total_binge_sessions,
        round(CAST(100 * sum(is_binge_session) / count(*) AS DECIMAL(38, 6)), 2)::DOUBLE AS binge_session_ratio,
        min(watch_date) AS first_watch_date,
        max(watch_date) AS last_watch_date,
        date_diff('day', CAST(min(watch_date) AS DATE), CAST(max(watch_date) AS DATE)) AS days_active,
        count(DISTINCT show_name) AS unique_shows_watched,
        count(DISTINCT CAST(watch_date AS DATE)) AS unique_watch_days,
        max(engagement_segment) AS current_engagement_segment,
        max(binge_segment) AS current_binge_segment,
        max(frequency_segment) AS current_frequency_segment,
        date_diff('day', CAST(max(watch_date) AS DATE), DATE '2024-04-01') AS days_since_last_watch,
        count(*) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00') AS sessions_last_7_days,
        sum(CAST(watch_duration_minutes AS DECIMAL(38, 9)))
            FILTER (WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00')::DOUBLE AS watch_time_last_7_days,
        avg(CAST(engagement_score AS DECIMAL(38, 9)))
            FILTER (WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00')::DOUBLE AS engagement_last_7_days,
        count(*) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00') AS sessions_last_30_days,
        sum(CAST(watch_duration_minutes AS DECIMAL(38, 9)))
            FILTER (WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00')::DOUBLE AS watch_time_last_30_days,
        list_sort(list(DISTINCT show_name)) AS top_shows,
        avg(CAST(rolling_avg_engagement_7sessions AS DECIMAL(38, 9)))::DOUBLE AS avg_rolling_engagement,
        avg(CAST(rolling_avg_duration_7sessions AS DECIMAL(38, 9)))::DOUBLE AS avg_rolling_duration,
        avg(binge_sessions_last_7)::DOUBLE AS avg_binge_sessions_per_week
    FROM fact
    GROUP BY user_id
),
cuts AS (
    SELECT quantile_cont(total_watch_time_minutes, 0.7) AS p70,
           quantile_cont(total_watch_time_minutes, 0.9) AS p90
    FROM agg
),
users AS (
    SELECT
        agg.*,
        peaks.most_common_watch_hour,
        peaks.most_common_watch_day,
        CASE WHEN days_since_last_watch <= 1 THEN 'Active'
             WHEN days_since_last_watch <= 7 THEN 'Recent'
             WHEN days_since_last_watch <= 30 THEN 'Occasional'
             ELSE 'Inactive' END AS activity_status,
        percent_rank() OVER (ORDER BY total_watch_time_minutes) AS watch_time_percentile,
        percent_rank() OVER (ORDER BY avg_engagement_score) AS engagement_percentile,
        percent_rank() OVER (ORDER BY binge_session_ratio) AS binge_percentile,
        CASE WHEN total_watch_time_minutes >= cuts.p90 THEN 'Heavy Watcher'
             WHEN total_watch_time_minutes >= cuts.p70 THEN 'Regular Watcher'
             ELSE 'Light Watcher' END AS watch_intensity,
        CASE WHEN avg_engagement_score >= 80 THEN 'Highly Engaged'
             WHEN avg_engagement_score >= 60 THEN 'Moderately Engaged'
             ELSE 'Low Engagement' END AS engagement_level,
        CASE WHEN days_since_last_watch <= 1 THEN 'Retained'
             WHEN days_since_last_watch <= 7 THEN 'At Risk'
             ELSE 'Churned' END AS retention_status
    FROM agg JOIN peaks USING (user_id) CROSS JOIN cuts
)
