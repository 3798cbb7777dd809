-- Live polls with both scores, the correction received last per (game_id, seq).
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, seq ORDER BY received_at DESC, updated_at DESC, status DESC,
                                 period DESC, clock DESC, home_score DESC, away_score DESC, provider DESC) AS pick
    FROM score_snapshots WHERE home_score IS NOT NULL AND away_score IS NOT NULL
) t WHERE pick = 1
