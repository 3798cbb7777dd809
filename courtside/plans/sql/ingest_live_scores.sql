SELECT game_id, seq, updated_at, received_at, status, period, clock, home_score, away_score, provider FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY updated_at DESC, seq DESC, received_at DESC, status DESC,
                                 period DESC, clock DESC, home_score DESC, away_score DESC, provider DESC) AS pick
    FROM score_snapshots WHERE home_score IS NOT NULL AND away_score IS NOT NULL
) t WHERE pick = 1
