SELECT team, team || ' have played ' || games || ' games: ' || wins || ' wins, ' || losses || ' losses and ' || ties
       || ' ties, scoring ' || points_for || ' and conceding ' || points_against || ' points.' AS text
FROM team_stats
