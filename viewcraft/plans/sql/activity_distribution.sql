WITH /*session_fact*/,
per_user AS (SELECT user_id, count(*) AS sessions FROM fact GROUP BY user_id),
per_count AS (SELECT sessions, count(*) AS user_count FROM per_user GROUP BY sessions)
SELECT CAST(row_number() OVER (ORDER BY user_count DESC, sessions) AS INTEGER) AS rank, sessions, user_count
FROM per_count ORDER BY user_count DESC, sessions LIMIT 10
