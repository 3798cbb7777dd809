SELECT i.metadata.team AS team, count(*) AS vectors,
       count_if(NOT coalesce(len(i."values") = 64
                 AND list_bool_and(list_transform(i."values", lambda x: x IS NOT NULL AND isfinite(x)))
                 AND list_bool_or(list_transform(i."values", lambda x: x <> 0)), FALSE)) AS invalid,
       count_if(g.game_id IS NULL) AS orphans, count_if(i.metadata.momentum IS NULL) AS null_momentum,
       min(i.indexed_at) AS oldest_indexed_at, max(i.indexed_at) AS newest_indexed_at
FROM vector_index i LEFT JOIN silver_games g ON g.game_id = i.id
GROUP BY ALL
