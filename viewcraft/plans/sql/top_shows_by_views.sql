WITH /*session_fact*/, /*show_rollup*/
SELECT CAST(row_number() OVER (ORDER BY total_views DESC, show_name) AS INTEGER) AS rank, show_name, total_views,
       avg_engagement_score, popularity_category
FROM shows ORDER BY total_views DESC, show_name LIMIT 15
