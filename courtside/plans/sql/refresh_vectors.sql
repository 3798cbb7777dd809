SELECT g.game_id AS id,
       CASE WHEN i.id IS NULL THEN 'new'
            WHEN i.metadata.context IS DISTINCT FROM g.ai_feature_text THEN 'changed'
            WHEN i.metadata.team IS DISTINCT FROM g.home_team OR i.metadata.away_team IS DISTINCT FROM g.away_team
              OR i.metadata.momentum IS DISTINCT FROM g.momentum_score OR i.metadata."timestamp" IS DISTINCT FROM g."timestamp"
              THEN 'metadata_only'
            ELSE 'unchanged' END AS action
FROM gold_features g LEFT JOIN vector_index i ON i.id = g.game_id
WHERE coalesce(g.ai_feature_text, '') <> ''
