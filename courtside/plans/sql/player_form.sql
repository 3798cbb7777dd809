SELECT player, game_id, game_time, points,
       avg(points) OVER (PARTITION BY player ORDER BY game_time, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_points
FROM (SELECT b.game_id, b.player, max(b.points) AS points, any_value(g.event_time) AS game_time
      FROM clean_boxscores b JOIN silver_games g ON g.game_id = b.game_id
      GROUP BY b.game_id, b.player) t
