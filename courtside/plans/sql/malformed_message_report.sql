SELECT CAST(kafka_ts AS DATE) AS day, reason, count(*) AS messages,
       arg_min(kafka_partition, (kafka_partition, kafka_offset)) AS example_partition,
       arg_min(kafka_offset, (kafka_partition, kafka_offset)) AS example_offset
FROM bronze_events WHERE reason IS NOT NULL GROUP BY ALL
