WITH counts AS (
    SELECT (SELECT count(*) FROM watch_sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM watch_sessions))
               AS duplicates,
           (SELECT count(*) FROM watch_sessions WHERE completion_rate < 0 OR completion_rate > 1) AS bad_completion,
           (SELECT count(*) FROM watch_sessions WHERE watch_date > TIMESTAMP '2024-04-01 00:00:00') AS future_dates
),
issues AS (
    SELECT 'duplicates' AS issue_type, duplicates AS affected_rows,
           CASE WHEN duplicates > 10 THEN 'High' ELSE 'Medium' END AS severity FROM counts
    UNION ALL SELECT 'bad_completion', bad_completion, 'High' FROM counts
    UNION ALL SELECT 'future_dates', future_dates, 'Medium' FROM counts
)
SELECT issue_type, affected_rows, severity FROM issues WHERE affected_rows > 0
