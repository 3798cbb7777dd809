WITH s AS (
    SELECT *, scored > conceded AS win FROM team_sides
), l AS (
    SELECT *, sum(CASE WHEN win THEN 0 ELSE 1 END) OVER (PARTITION BY team ORDER BY event_time, game_id
                                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
           row_number() OVER (PARTITION BY team ORDER BY event_time DESC, game_id DESC) AS from_end
    FROM s
), runs AS (
    SELECT team, run, count(*) AS length, arg_min(game_id, (event_time, game_id)) AS start_game,
           arg_max(game_id, (event_time, game_id)) AS end_game, min(event_time) AS first_time, min(game_id) AS first_id
    FROM l WHERE win GROUP BY team, run
), best AS (
    SELECT team, max(length) AS longest, arg_min(start_game, (-length, first_time, start_game)) AS start_game,
           arg_min(end_game, (-length, first_time, start_game)) AS end_game
    FROM runs GROUP BY team
), cur AS (
    SELECT l.team, CASE WHEN l.win THEN r.length ELSE 0 END AS current_streak
    FROM l LEFT JOIN runs r ON r.team = l.team AND r.run = l.run WHERE l.from_end = 1
)
SELECT cur.team, coalesce(best.longest, 0) AS longest_streak, best.start_game, best.end_game,
       CAST(cur.current_streak AS BIGINT) AS current_streak
FROM cur LEFT JOIN best USING (team)
