SELECT game_id, player, opponent, points, game_time FROM (
    SELECT b.game_id, b.player, b.opponent, b.points, g.event_time AS game_time,
           row_number() OVER (PARTITION BY b.game_id, b.player ORDER BY b.points DESC, b.opponent DESC) AS pick
    FROM clean_boxscores b JOIN silver_games g ON g.game_id = b.game_id
    WHERE b.points >= 50
      AND g.event_time BETWEEN TIMESTAMPTZ '2024-06-30 23:59:59+00' AND TIMESTAMPTZ '2026-06-30 23:59:59+00'
) t WHERE pick = 1
