SELECT event_id, event_type, session_id, user_id, game_id, region, device, position_s, event_time, kafka_ts,
       home_team, away_team, game_time
FROM silver_events
