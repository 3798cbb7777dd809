SELECT event_id, kafka_ts, kafka_partition, kafka_offset, event_type, session_id, user_id, game_id, region, device,
       position_s, event_time, bitrate_kbps
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS pick
      FROM bronze_events WHERE reason IS NULL) e
WHERE pick = 1
