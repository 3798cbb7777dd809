-- Box-score rows with player and team trimmed; identical rows once.
SELECT DISTINCT game_id, trim(player) AS player, trim(team) AS team, opponent, points, minutes, starter
FROM player_boxscores
