SELECT DISTINCT msg_partition, msg_offset,
       CAST(floor(epoch_us(broker_time) / 1000000.0) AS BIGINT) AS epoch_seconds,
       CAST(floor(epoch_us(broker_time) / 1000.0) AS BIGINT) AS epoch_millis,
       timezone('America/New_York', timezone('UTC', broker_time)) AS local_time,
       CAST(broker_time + INTERVAL 12 HOUR AS DATE) AS rounded_day
FROM watch_events
