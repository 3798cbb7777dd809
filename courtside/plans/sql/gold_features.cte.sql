-- Gold features: Silver games with 3-game home momentum and the feature sentence.
SELECT *,
       'As of ' || trim("timestamp") || ', the ' || home_team || ' are showing a momentum score of '
       || CAST(CAST(round(momentum_score, 1) AS DECIMAL(38, 1)) AS VARCHAR)
       || '. Key historical performer: ' || key_performer AS ai_feature_text
FROM (
    SELECT *, avg(home_score) OVER (PARTITION BY home_team ORDER BY event_time, game_id
                                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS momentum_score
    FROM silver_games
) m
