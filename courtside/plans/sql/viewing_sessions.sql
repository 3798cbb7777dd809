SELECT * FROM viewing_sessions
