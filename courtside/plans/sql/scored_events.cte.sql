SELECT e.event_id, e.game_id, e.event_time, s.seq, s.status, s.home_score, s.away_score
FROM (SELECT * FROM silver_events WHERE game_id IS NOT NULL) e
LEFT JOIN LATERAL (
    SELECT seq, status, home_score, away_score FROM usable_snapshots u
    WHERE u.game_id = e.game_id AND u.updated_at <= e.event_time
    ORDER BY u.updated_at DESC, u.seq DESC LIMIT 1
) s ON TRUE
