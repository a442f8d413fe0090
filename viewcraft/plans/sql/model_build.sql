WITH /*session_fact*/, /*user_rollup*/, /*show_rollup*/
SELECT 'stg_sessions' AS model, 'view' AS kind, (SELECT count(*) FROM stg) AS row_count
UNION ALL SELECT 'user_engagement', 'view', (SELECT count(*) FROM fact)
UNION ALL SELECT 'fact_sessions', 'table', (SELECT count(*) FROM fact)
UNION ALL SELECT 'dim_users', 'table', (SELECT count(*) FROM users)
UNION ALL SELECT 'dim_shows', 'table', (SELECT count(*) FROM shows)
UNION ALL SELECT 'mart_user_analytics', 'table', (SELECT count(*) FROM users)
UNION ALL SELECT 'mart_content_analytics', 'table', (SELECT count(*) FROM shows)
