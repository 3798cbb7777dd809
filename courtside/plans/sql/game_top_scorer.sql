SELECT game_id, arg_min(player, (-points, player)) AS player, arg_min(team, (-points, player, team)) AS team,
       max(points) AS points, count(DISTINCT CASE WHEN points > 0 THEN player END) AS players_scoring
FROM clean_boxscores WHERE points IS NOT NULL GROUP BY game_id
