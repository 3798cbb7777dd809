WITH f AS (
    SELECT game_id, arg_max(home_score, seq) AS final_home, arg_max(away_score, seq) AS final_away
    FROM usable_snapshots WHERE status = 'final' GROUP BY game_id
), d AS (
    SELECT game_id, max(away_score - home_score) AS home_deficit, max(home_score - away_score) AS away_deficit
    FROM usable_snapshots GROUP BY game_id
)
SELECT * FROM (
    SELECT f.game_id, CASE WHEN final_home > final_away THEN 'home' ELSE 'away' END AS winner_side,
           CASE WHEN final_home > final_away THEN home_deficit ELSE away_deficit END AS max_deficit, final_home, final_away
    FROM f JOIN d USING (game_id) WHERE final_home <> final_away
) t WHERE max_deficit >= 15
