WITH /*session_fact*/,
vals AS (
    SELECT DISTINCT 'show' AS kind, show_name AS value FROM fact
    UNION ALL
    SELECT DISTINCT 'user' AS kind, user_id AS value FROM fact
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY value) AS position, value FROM vals
