SELECT game_id, count(*) AS sessions, sum(watch_s) AS total_watch_s, avg(watch_s) AS avg_watch_s
FROM viewing_sessions GROUP BY game_id
