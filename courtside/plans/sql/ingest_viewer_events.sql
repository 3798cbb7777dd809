SELECT kafka_partition, kafka_offset, kafka_ts, raw_value, event_id, event_type, session_id, user_id, game_id, region,
       device, position_s, bitrate_kbps, client_ip, event_time, reason
FROM bronze_events
