SELECT e.event_id, e.kafka_ts, e.kafka_partition, e.kafka_offset, e.event_type, e.session_id, e.user_id, e.game_id,
       e.region, e.device, e.position_s, e.event_time, e.bitrate_kbps, g.home_team, g.away_team, g.event_time AS game_time
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_ts, kafka_partition, kafka_offset) AS pick
      FROM bronze_events WHERE reason IS NULL) e
LEFT JOIN silver_games g ON g.game_id = trim(e.game_id)
WHERE e.pick = 1
