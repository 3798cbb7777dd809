SELECT team, count(*) AS games, count_if(scored > conceded) AS wins, count_if(scored < conceded) AS losses,
       count_if(scored = conceded) AS ties, sum(scored) AS points_for, sum(conceded) AS points_against,
       count_if(home) AS home_games, count_if(NOT home) AS away_games,
       count_if(home AND scored > conceded) AS home_wins, count_if(NOT home AND scored > conceded) AS away_wins
FROM team_sides GROUP BY team
