SELECT id, reason, indexed_at FROM (
    SELECT i.id, i.indexed_at,
           CASE WHEN g.game_id IS NULL THEN 'orphan'
                WHEN coalesce(g.ai_feature_text, '') = '' THEN 'no_text'
                WHEN i.metadata.context IS DISTINCT FROM g.ai_feature_text THEN 'text_changed' END AS reason
    FROM vector_index i LEFT JOIN gold_features g ON g.game_id = i.id
) t WHERE reason IS NOT NULL
