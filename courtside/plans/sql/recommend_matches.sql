WITH views AS (
    SELECT user_id, game_id, max(event_time) AS last_time FROM silver_events
    WHERE user_id IS NOT NULL AND game_id IS NOT NULL AND game_id IN (SELECT game_id FROM silver_games)
    GROUP BY ALL
), hist AS (
    SELECT user_id, game_id AS h FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_time DESC, game_id) AS r FROM views) t
    WHERE r <= 50
), co AS (
    SELECT a.game_id AS h, b.game_id AS g, count(*) AS shared
    FROM views a JOIN views b ON a.user_id = b.user_id AND a.game_id <> b.game_id GROUP BY ALL
), scores AS (
    SELECT hist.user_id, co.g, sum(co.shared) AS score FROM hist JOIN co USING (h) GROUP BY ALL
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, game_id, score FROM (
    SELECT s.user_id, s.g AS game_id, s.score,
           row_number() OVER (PARTITION BY s.user_id ORDER BY s.score DESC, s.g) AS rank
    FROM scores s ANTI JOIN views v ON v.user_id = s.user_id AND v.game_id = s.g
    WHERE s.score > 0
) t WHERE rank <= 5
