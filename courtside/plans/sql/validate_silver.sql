SELECT * FROM silver_games
