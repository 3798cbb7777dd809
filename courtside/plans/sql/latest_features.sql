SELECT team, game_id, event_time, momentum_score, ai_feature_text,
       CAST(row_number() OVER (ORDER BY momentum_score DESC NULLS LAST, team) AS INTEGER) AS rank
FROM (SELECT home_team AS team, game_id, event_time, momentum_score, ai_feature_text,
             row_number() OVER (PARTITION BY home_team ORDER BY event_time DESC, game_id DESC) AS pick
      FROM gold_features WHERE event_time <= TIMESTAMPTZ '2026-03-01 00:00:00+00') t
WHERE pick = 1
