SELECT game_id, max(viewers) AS peak_viewers, arg_min(minute, (-viewers, minute)) AS peak_minute, count(*) AS minutes
FROM (SELECT game_id, date_trunc('minute', event_time) AS minute, count(DISTINCT session_id) AS viewers
      FROM silver_events WHERE game_id IS NOT NULL AND session_id IS NOT NULL GROUP BY ALL) c
GROUP BY game_id
