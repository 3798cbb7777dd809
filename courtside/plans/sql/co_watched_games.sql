WITH views AS (
    SELECT DISTINCT user_id, game_id FROM silver_events
    WHERE user_id IS NOT NULL AND game_id IS NOT NULL AND game_id IN (SELECT game_id FROM silver_games)
), n AS (SELECT game_id, count(*) AS n FROM views GROUP BY game_id),
pairs AS (
    SELECT a.game_id AS g, b.game_id AS h, count(*) AS shared
    FROM views a JOIN views b ON a.user_id = b.user_id AND a.game_id <> b.game_id GROUP BY ALL
)
SELECT game_id, CAST(rank AS INTEGER) AS rank, other_game_id, shared, jaccard FROM (
    SELECT p.g AS game_id, p.h AS other_game_id, p.shared, p.shared / (ng.n + nh.n - p.shared) AS jaccard,
           row_number() OVER (PARTITION BY p.g ORDER BY p.shared / (ng.n + nh.n - p.shared) DESC, p.shared DESC, p.h) AS rank
    FROM pairs p JOIN n ng ON ng.game_id = p.g JOIN n nh ON nh.game_id = p.h
    WHERE p.shared >= 2
) t WHERE rank <= 10
