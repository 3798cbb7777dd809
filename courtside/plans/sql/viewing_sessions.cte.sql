SELECT s.session_id, s.game_id, s.seq, m.user_id, s.start_time, s.end_time, s.watch_s, s.events, s.stopped
FROM (
    SELECT session_id, game_id, seq, min(event_time) AS start_time, max(event_time) AS end_time,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS watch_s,
           count(*) AS events, coalesce(bool_or(event_type = 'stop'), FALSE) AS stopped
    FROM sessionized GROUP BY session_id, game_id, seq
) s
LEFT JOIN (
    SELECT session_id, game_id, seq, arg_min(user_id, (-n, user_id)) AS user_id
    FROM (SELECT session_id, game_id, seq, user_id, count(*) AS n FROM sessionized WHERE user_id IS NOT NULL GROUP BY ALL) u
    GROUP BY ALL
) m USING (session_id, game_id, seq)
