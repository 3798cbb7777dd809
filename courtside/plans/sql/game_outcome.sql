SELECT game_id,
       CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL WHEN home_score > away_score THEN home_team ELSE away_team END AS winner,
       CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL WHEN home_score > away_score THEN away_team ELSE home_team END AS loser,
       abs(home_score - away_score) AS margin,
       home_score = away_score AS is_tie
FROM silver_games
