SELECT b.game_id, CASE WHEN b.team = g.home_team THEN 'home' ELSE 'away' END AS side,
       any_value(CASE WHEN b.team = g.home_team THEN g.home_score ELSE g.away_score END) AS game_score,
       sum(b.points) AS box_points, count(*) AS "rows", count_if(b.points IS NULL) AS null_rows,
       any_value(CASE WHEN b.team = g.home_team THEN g.home_score ELSE g.away_score END) = sum(b.points) AS agrees
FROM clean_boxscores b JOIN silver_games g ON g.game_id = b.game_id
WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL AND (b.team = g.home_team OR b.team = g.away_team)
GROUP BY b.game_id, side
