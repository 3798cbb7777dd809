SELECT game_id, date_trunc('minute', event_time) AS minute, count(DISTINCT session_id) AS viewers, count(*) AS events
FROM silver_events WHERE game_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL
