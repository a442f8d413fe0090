WITH /*session_fact*/,
a AS (SELECT show_name, count(*) AS raw_rows FROM watch_sessions GROUP BY show_name),
b AS (SELECT show_name, count(*) AS fact_rows FROM fact GROUP BY show_name),
j AS (
    SELECT coalesce(a.show_name, b.show_name) AS show_name, coalesce(raw_rows, 0) AS raw_rows,
           coalesce(fact_rows, 0) AS fact_rows
    FROM a FULL OUTER JOIN b ON a.show_name IS NOT DISTINCT FROM b.show_name
)
SELECT show_name, raw_rows, fact_rows, raw_rows - fact_rows AS difference FROM j WHERE raw_rows <> fact_rows
