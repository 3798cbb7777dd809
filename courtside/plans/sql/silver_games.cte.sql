-- Silver games: trimmed keys, UTC event_time, valid rows only, the last landed row per game.
SELECT game_id, event_time, "timestamp", home_team, away_team, home_score, away_score,
       key_performer, match_summary, source_file, ingested_at
FROM (
    SELECT *,
           row_number() OVER (
               PARTITION BY game_id
               ORDER BY ingested_at DESC, event_time DESC NULLS LAST, "timestamp" DESC NULLS LAST,
                        home_team DESC NULLS LAST, away_team DESC NULLS LAST, home_score DESC NULLS LAST,
                        away_score DESC NULLS LAST, key_performer DESC NULLS LAST,
                        match_summary DESC NULLS LAST, source_file DESC NULLS LAST) AS pick
    FROM typed_games
    WHERE coalesce(game_id, '') <> ''
      AND event_time IS NOT NULL
      AND coalesce(home_team, '') <> '' AND coalesce(away_team, '') <> ''
      AND home_team <> away_team
      AND coalesce(home_score, 0) >= 0 AND coalesce(away_score, 0) >= 0
) t
WHERE pick = 1
