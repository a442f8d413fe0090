WITH /*session_fact*/
SELECT event_id, user_id, watch_date,
       CAST(dayofweek(watch_date) + 1 AS INTEGER) AS day_of_week,
       CAST(isodow(watch_date) AS INTEGER) AS iso_day_of_week,
       strftime(watch_date, '%a') AS day_name_short,
       CAST(day(watch_date) AS INTEGER) AS day_of_month,
       CAST(dayofyear(watch_date) AS INTEGER) AS day_of_year,
       CAST(watch_date AS DATE) - CAST(dayofweek(watch_date) AS INTEGER) AS week_start,
       CAST(watch_date AS DATE) - CAST(dayofweek(watch_date) AS INTEGER) + 6 AS week_end,
       CAST(weekofyear(watch_date) AS INTEGER) AS iso_week_of_year,
       strftime(watch_date, '%B') AS month_name,
       strftime(watch_date, '%b') AS month_name_short
FROM fact
