SELECT CAST(row_number() OVER (ORDER BY win_pct DESC, point_diff DESC, team) AS INTEGER) AS position, *
FROM (SELECT team, games, wins, losses, ties, (wins + 0.5 * ties) / games AS win_pct,
             points_for - points_against AS point_diff FROM team_stats) t
