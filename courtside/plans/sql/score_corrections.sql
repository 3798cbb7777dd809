WITH v AS (
    SELECT trim(game_id) AS game_id, home_score, away_score, key_performer,
           min(ingested_at) AS dated, max(ingested_at) AS last_seen
    FROM games_raw WHERE coalesce(trim(game_id), '') <> ''
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY dated, home_score NULLS FIRST, away_score NULLS FIRST, key_performer NULLS FIRST) AS up,
              row_number() OVER (PARTITION BY game_id ORDER BY dated DESC, home_score DESC NULLS LAST, away_score DESC NULLS LAST, key_performer DESC NULLS LAST) AS down,
              count(*) OVER (PARTITION BY game_id) AS versions,
              min(dated) OVER (PARTITION BY game_id) AS first_ingested_at,
              max(last_seen) OVER (PARTITION BY game_id) AS last_ingested_at
    FROM v
)
SELECT game_id, any_value(versions) AS versions, any_value(first_ingested_at) AS first_ingested_at,
       any_value(last_ingested_at) AS last_ingested_at,
       max(CASE WHEN up = 1 THEN home_score END) AS first_home, max(CASE WHEN up = 1 THEN away_score END) AS first_away,
       max(CASE WHEN down = 1 THEN home_score END) AS last_home, max(CASE WHEN down = 1 THEN away_score END) AS last_away
FROM ranked WHERE versions >= 2 GROUP BY game_id
