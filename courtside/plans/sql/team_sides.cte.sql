-- Each scored Silver game from both teams' sides.
SELECT game_id, event_time, home_team AS team, away_team AS opponent, home_score AS scored, away_score AS conceded, TRUE AS home
FROM silver_games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
UNION ALL
SELECT game_id, event_time, away_team, home_team, away_score, home_score, FALSE
FROM silver_games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
