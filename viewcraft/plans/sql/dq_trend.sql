WITH runs AS (
    SELECT DISTINCT CAST(created_at AS DATE) AS run_date FROM watch_sessions ORDER BY run_date DESC LIMIT 10
),
t AS (
    SELECT w.*, CAST(w.created_at AS DATE) AS run_date,
           CAST(CAST(w.created_at AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AS as_of
    FROM watch_sessions w WHERE CAST(w.created_at AS DATE) IN (SELECT run_date FROM runs)
),
distinct_rows AS (
    SELECT run_date, count(*) AS n FROM (
        SELECT DISTINCT event_id, user_id, show_name, watch_duration_minutes, watch_date, engagement_score,
               completion_rate, created_at, run_date FROM t
    ) GROUP BY run_date
),
g AS (
    SELECT run_date, count(*) AS n,
        (100.0 * count(event_id) + 100.0 * count(user_id) + 100.0 * count(show_name)
         + 100.0 * count(*) FILTER (WHERE watch_duration_minutes IS NOT NULL AND NOT isnan(watch_duration_minutes))
         + 100.0 * count(watch_date)
         + 100.0 * count(*) FILTER (WHERE engagement_score IS NOT NULL AND NOT isnan(engagement_score))
         + 100.0 * count(*) FILTER (WHERE completion_rate IS NOT NULL AND NOT isnan(completion_rate))
         + 100.0 * count(created_at)) / count(*) / 8 AS completeness,
        (100.0 * count(*) FILTER (WHERE user_id IS NOT NULL AND user_id <> '')
         + 100.0 * count(*) FILTER (WHERE watch_duration_minutes > 0 AND watch_duration_minutes <= 1440
                                    AND NOT isnan(watch_duration_minutes))
         + 100.0 * count(*) FILTER (WHERE watch_date >= as_of - INTERVAL 1 YEAR
                                    AND watch_date <= as_of + INTERVAL 1 YEAR)) / count(*) / 3 AS accuracy,
        (100.0 * count(user_id) / count(*) + 100.0) / 2 AS consistency,
        100.0 * count(DISTINCT user_id) / count(*) AS u_users,
        (100.0 * count(*) FILTER (WHERE watch_date >= as_of - INTERVAL 24 HOUR)
         + 100.0 * count(*) FILTER (WHERE watch_date >= as_of - INTERVAL 30 DAY)) / count(*) / 2 AS timeliness
    FROM t GROUP BY run_date, as_of
)
SELECT g.run_date,
       0.25 * completeness + 0.30 * accuracy + 0.20 * consistency
       + 0.15 * (100.0 * d.n / g.n + u_users) / 2 + 0.10 * timeliness AS overall,
       completeness, accuracy, consistency
FROM g JOIN distinct_rows d USING (run_date)
