SELECT game_id, device, count(*) AS heartbeats, avg(bitrate_kbps) AS avg_kbps,
       avg(CASE WHEN bitrate_kbps < 1000 THEN 1.0 ELSE 0.0 END) AS low_share
FROM silver_events WHERE event_type = 'heartbeat' AND game_id IS NOT NULL AND bitrate_kbps IS NOT NULL GROUP BY ALL
