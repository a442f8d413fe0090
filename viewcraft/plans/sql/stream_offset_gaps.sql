WITH copies AS (
    SELECT msg_partition, msg_offset, count(*) AS n FROM watch_events GROUP BY 1, 2
),
seq AS (
    SELECT msg_partition, msg_offset, lead(msg_offset) OVER (PARTITION BY msg_partition ORDER BY msg_offset) AS nxt
    FROM copies
)
SELECT msg_partition, msg_offset AS after_offset, nxt AS next_offset, nxt - msg_offset - 1 AS missing
FROM seq WHERE nxt - msg_offset > 1
UNION ALL
SELECT msg_partition, msg_offset, msg_offset, 1 - n FROM copies WHERE n > 1
