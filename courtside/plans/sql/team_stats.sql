SELECT * FROM team_stats
