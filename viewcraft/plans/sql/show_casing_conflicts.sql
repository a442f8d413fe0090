WITH names AS (
    SELECT show_name, count(*) AS n FROM watch_sessions WHERE show_name IS NOT NULL GROUP BY show_name
)
SELECT lower(show_name) AS show_key, list_sort(list(show_name)) AS variants, sum(n)::BIGINT AS rows
FROM names GROUP BY lower(show_name) HAVING count(*) > 1
