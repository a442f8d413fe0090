SELECT event_id, created_at,
       md5(coalesce(user_id, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(show_name, '_dbt_utils_surrogate_key_null_') || '-'
           || coalesce(CASE WHEN microsecond(watch_date) % 1000000 = 0 THEN strftime(watch_date, '%Y-%m-%d %H:%M:%S')
                            ELSE rtrim(strftime(watch_date, '%Y-%m-%d %H:%M:%S.%f'), '0') END,
                       '_dbt_utils_surrogate_key_null_')) AS session_key
FROM watch_sessions
