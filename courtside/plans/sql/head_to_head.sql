SELECT team_a, team_b, count(*) AS games, count_if(a > b) AS a_wins, count_if(b > a) AS b_wins, count_if(a = b) AS ties,
       sum(a) AS a_points, sum(b) AS b_points, max(event_time) AS last_met
FROM (SELECT least(home_team, away_team) AS team_a, greatest(home_team, away_team) AS team_b,
             CASE WHEN home_team < away_team THEN home_score ELSE away_score END AS a,
             CASE WHEN home_team < away_team THEN away_score ELSE home_score END AS b, event_time
      FROM silver_games WHERE home_score IS NOT NULL AND away_score IS NOT NULL) p
GROUP BY team_a, team_b
