SELECT player, team, player || ' of the ' || team || ' has ' || appearances || ' appearances, ' || total_points
       || ' points in all, ' || CAST(CAST(round(mean_points, 1) AS DECIMAL(38, 1)) AS VARCHAR) || ' a game and a best of '
       || best_points || '.' AS text
FROM (SELECT player, team, count(DISTINCT game_id) AS appearances, sum(points) AS total_points, avg(points) AS mean_points,
             max(points) AS best_points
      FROM (SELECT DISTINCT game_id, trim(player) AS player, team, opponent, points, minutes, starter FROM player_boxscores) b
      GROUP BY player, team) s
