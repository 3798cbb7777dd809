-- Landed games with trimmed keys and the UTC time parsed from the landed text.
SELECT trim(game_id) AS game_id,
       CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?')
            THEN timezone('UTC', try_strptime(substr(trim("timestamp"), 1, 19), '%Y-%m-%dT%H:%M:%S')
                 + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(trim("timestamp"), '\.(\d+)', 1), ''), '0'), 6, '0') AS BIGINT)))
       END AS event_time,
       "timestamp", trim(home_team) AS home_team, trim(away_team) AS away_team,
       home_score, away_score, trim(key_performer) AS key_performer, match_summary, source_file, ingested_at
FROM games_raw
