SELECT f.game_id, f.live_home, f.live_away, g.home_score AS game_home, g.away_score AS game_away,
       CASE WHEN f.live_home IS NULL OR f.live_away IS NULL OR g.home_score IS NULL OR g.away_score IS NULL THEN NULL
            ELSE f.live_home = g.home_score AND f.live_away = g.away_score END AS agrees
FROM (SELECT game_id, arg_max(home_score, (updated_at, seq)) AS live_home, arg_max(away_score, (updated_at, seq)) AS live_away
      FROM usable_snapshots WHERE status = 'final' GROUP BY game_id) f
LEFT JOIN silver_games g ON g.game_id = f.game_id
