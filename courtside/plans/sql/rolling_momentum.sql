SELECT game_id, home_team, event_time, home_score, momentum_score FROM gold_features
