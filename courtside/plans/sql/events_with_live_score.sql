SELECT * FROM scored_events
