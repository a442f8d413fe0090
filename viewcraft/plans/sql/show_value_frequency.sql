WITH c AS (SELECT show_name, count(*) AS rows FROM watch_sessions WHERE show_name IS NOT NULL GROUP BY show_name)
SELECT row_number() OVER (ORDER BY rows DESC, show_name) AS rank, show_name, rows FROM c
