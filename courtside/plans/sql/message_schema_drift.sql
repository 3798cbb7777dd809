SELECT field, count(*) AS messages, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
FROM (SELECT kafka_ts, unnest(list_distinct(json_keys(TRY_CAST(value AS JSON)))) AS field
      FROM playback_messages WHERE json_type(TRY_CAST(value AS JSON)) = 'OBJECT') k
WHERE field NOT IN ('event_id', 'event_type', 'session_id', 'user_id', 'game_id', 'region', 'device', 'position_s',
                    'bitrate_kbps', 'client_ip', 'timestamp')
GROUP BY field
