SELECT game_id, region, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions, count(*) AS events
FROM silver_events WHERE game_id IS NOT NULL GROUP BY ALL
