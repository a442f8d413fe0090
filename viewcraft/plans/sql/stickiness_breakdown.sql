WITH /*session_fact*/, /*show_rollup*/
SELECT content_stickiness, count(*) AS show_count, avg(avg_views_per_viewer) AS avg_views_per_viewer
FROM shows GROUP BY content_stickiness
