SELECT date_trunc('hour', kafka_ts) AS hour, count(*) AS messages,
       count_if((epoch_us(kafka_ts) - epoch_us(event_time)) / 1e6 > 300) AS late,
       count_if((epoch_us(kafka_ts) - epoch_us(event_time)) / 1e6 > 3600) AS very_late,
       max((epoch_us(kafka_ts) - epoch_us(event_time)) / 1e6) AS max_delay_s
FROM bronze_events WHERE event_time IS NOT NULL GROUP BY ALL
