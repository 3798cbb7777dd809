SELECT session_id, game_id, start_time, end_time, watch_s FROM viewing_sessions
