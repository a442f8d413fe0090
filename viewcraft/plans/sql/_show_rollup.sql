show_hour_counts AS (
    SELECT show_name, watch_hour, count(*) AS n FROM fact GROUP BY show_name, watch_hour
),
show_day_counts AS (
    SELECT show_name, day_name, count(*) AS n FROM fact GROUP BY show_name, day_name
),
show_peaks AS (
    SELECT h.show_name, h.most_common_watch_hour, d.most_common_watch_day
    FROM (SELECT show_name, first(watch_hour ORDER BY n DESC, watch_hour) AS most_common_watch_hour
          FROM show_hour_counts GROUP BY show_name) h
    JOIN (SELECT show_name, first(day_name ORDER BY n DESC, day_name) AS most_common_watch_day
          FROM show_day_counts GROUP BY show_name) d USING (show_name)
),
show_agg AS (
    SELECT
        show_name,
        count(*) AS total_views,
        count(DISTINCT user_id) AS unique_viewers,
        sum(CAST(watch_duration_minutes AS DECIMAL(38, 9)))::DOUBLE AS total_watch_time_minutes,
        avg(CAST(watch_duration_minutes AS DECIMAL(38, 9)))::DOUBLE AS avg_watch_duration,
        avg(CAST(engagement_score AS DECIMAL(38, 9)))::DOUBLE AS avg_engagement_score,
        avg(CAST(completion_rate AS DECIMAL(38, 9)))::DOUBLE AS avg_completion_rate,
        sum(is_binge_session) AS total_binge_sessions,
        round(CAST(100 * sum(is_binge_session) / count(*) AS DECIMAL(38, 6)), 2)::DOUBLE AS binge_session_ratio,
        min(watch_date) AS first_watched_date,
        max(watch_date) AS last_watched_date,
        date_diff('day', CAST(min(watch_date) AS DATE), CAST(max(watch_date) AS DATE)) AS days_in_catalog,
        round(CAST(count(*) / count(DISTINCT user_id) AS DECIMAL(38, 6)), 2)::DOUBLE AS avg_views_per_viewer,
        round(CAST(sum(CAST(watch_duration_minutes AS DECIMAL(38, 9))) / count(DISTINCT user_id)
                   AS DECIMAL(38, 6)), 2)::DOUBLE AS avg_watch_time_per_viewer,
        count(DISTINCT CAST(watch_date AS DATE)) AS unique_watch_days,
        round(CAST(count(*) / count(DISTINCT CAST(watch_date AS DATE)) AS DECIMAL(38, 6)), 2)::DOUBLE
            AS avg_daily_views,
        date_diff('day', CAST(max(watch_date) AS DATE), DATE '2024-04-01') AS days_since_last_view,
        count(*) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00') AS views_last_7_days,
        count(DISTINCT user_id) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00')
            AS unique_viewers_last_7_days,
        avg(CAST(engagement_score AS DECIMAL(38, 9)))
            FILTER (WHERE watch_date >= TIMESTAMP '2024-03-25 00:00:00')::DOUBLE AS engagement_last_7_days,
        count(*) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00') AS views_last_30_days,
        count(DISTINCT user_id) FILTER (WHERE watch_date >= TIMESTAMP '2024-03-02 00:00:00')
            AS unique_viewers_last_30_days,
        avg(CAST(rolling_avg_engagement_7sessions AS DECIMAL(38, 9)))::DOUBLE AS avg_viewer_engagement,
        avg(CAST(rolling_avg_duration_7sessions AS DECIMAL(38, 9)))::DOUBLE AS avg_viewer_duration,
        avg(binge_sessions_last_7)::DOUBLE AS avg_binge_sessions_per_viewer
    FROM fact
    GROUP BY show_name
),
show_cuts AS (
    SELECT quantile_cont(total_views, 0.7) AS p70, quantile_cont(total_views, 0.9) AS p90 FROM show_agg
),
shows AS (
    SELECT
        show_agg.*,
        show_peaks.most_common_watch_hour,
        show_peaks.most_common_watch_day,
        percent_rank() OVER (ORDER BY total_views) AS views_percentile,
        percent_rank() OVER (ORDER BY avg_engagement_score) AS engagement_percentile,
        percent_rank() OVER (ORDER BY binge_session_ratio) AS binge_percentile,
        CASE WHEN total_views >= show_cuts.p90 THEN 'Blockbuster'
             WHEN total_views >= show_cuts.p70 THEN 'Hit'
             ELSE 'Regular' END AS popularity_category,
        CASE WHEN avg_engagement_score >= 80 THEN 'Highly Engaging'
             WHEN avg_engagement_score >= 60 THEN 'Moderately Engaging'
             ELSE 'Low Engagement' END AS engagement_level,
        CASE WHEN binge_session_ratio >= 50 THEN 'Binge-Worthy'
             WHEN binge_session_ratio >= 25 THEN 'Occasionally Binged'
             ELSE 'Regular Viewing' END AS binge_category,
        CASE WHEN days_since_last_view <= 1 THEN 'Trending'
             WHEN days_since_last_view <= 7 THEN 'Recent'
             WHEN days_since_last_view <= 30 THEN 'Stable'
             ELSE 'Declining' END AS trend_status,
        unique_viewers AS total_unique_viewers,
        round(CAST(total_views / unique_viewers AS DECIMAL(38, 6)), 2)::DOUBLE AS avg_sessions_per_viewer,
        CASE WHEN avg_views_per_viewer >= 3 THEN 'High Stickiness'
             WHEN avg_views_per_viewer >= 2 THEN 'Medium Stickiness'
             ELSE 'Low Stickiness' END AS content_stickiness
    FROM show_agg JOIN show_peaks USING (show_name) CROSS JOIN show_cuts
)
