SELECT g.game_id, g.home_team, g.key_performer,
       CASE WHEN coalesce(g.key_performer, '') = '' THEN 'missing'
            WHEN g.key_performer = 'Unknown Player' THEN 'unknown_player'
            WHEN r.players IS NULL OR len(r.players) = 0 THEN 'no_roster'
            WHEN list_contains(r.players, g.key_performer) THEN 'in_roster'
            ELSE 'not_in_roster' END AS status
FROM silver_games g
LEFT JOIN (SELECT team, list_filter(list_transform(players, lambda p: trim(p)), lambda p: p IS NOT NULL) AS players FROM rosters) r
  ON r.team = g.home_team
