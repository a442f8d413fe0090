SELECT count(*) AS rows_loaded,
       count(*) FILTER (WHERE engagement_score IS NULL OR completion_rate IS NULL) AS rows_with_null_scores,
       count(DISTINCT user_id) AS distinct_users
FROM watch_sessions
