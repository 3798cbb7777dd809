SELECT 'games_raw' AS table_name, 'filled' AS rule, 'game_id' AS columns, count(*) AS checked,
       count(*) FILTER (game_id IS NULL OR trim(game_id) = '') AS broken FROM games_raw
UNION ALL
SELECT 'games_raw', 'unique', 'game_id', coalesce(sum(n), 0)::BIGINT, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT
FROM (SELECT count(*) AS n FROM games_raw WHERE game_id IS NOT NULL GROUP BY game_id)
UNION ALL
SELECT 'games_raw', 'min', 'home_score', count(home_score), count(*) FILTER (home_score < 0) FROM games_raw
UNION ALL
SELECT 'games_raw', 'min', 'away_score', count(away_score), count(*) FILTER (away_score < 0) FROM games_raw
UNION ALL
SELECT 'player_boxscores', 'unique', 'game_id,player', coalesce(sum(n), 0)::BIGINT, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT
FROM (SELECT count(*) AS n FROM player_boxscores WHERE game_id IS NOT NULL AND player IS NOT NULL GROUP BY game_id, player)
UNION ALL
SELECT 'player_boxscores', 'refers_to', 'game_id', count(game_id), count(*) FILTER (
    game_id IS NOT NULL AND trim(game_id) NOT IN (SELECT trim(game_id) FROM games_raw WHERE game_id IS NOT NULL))
FROM player_boxscores
UNION ALL
SELECT 'score_snapshots', 'unique', 'game_id,seq', coalesce(sum(n), 0)::BIGINT, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT
FROM (SELECT count(*) AS n FROM score_snapshots WHERE game_id IS NOT NULL AND seq IS NOT NULL GROUP BY game_id, seq)
UNION ALL
SELECT 'score_snapshots', 'one_of', 'status', count(status),
       count(*) FILTER (status NOT IN ('scheduled', 'live', 'halftime', 'final')) FROM score_snapshots
UNION ALL
SELECT 'viewers', 'unique', 'user_id', coalesce(sum(n), 0)::BIGINT, coalesce(sum(n) FILTER (n > 1), 0)::BIGINT
FROM (SELECT count(*) AS n FROM viewers WHERE user_id IS NOT NULL GROUP BY user_id)
UNION ALL
SELECT 'viewers', 'filled', 'email', count(*), count(*) FILTER (email IS NULL OR trim(email) = '') FROM viewers
UNION ALL
SELECT 'viewers', 'one_of', 'plan', count(plan), count(*) FILTER (plan NOT IN ('free', 'basic', 'premium', 'family')) FROM viewers
UNION ALL
SELECT 'search_requests', 'min', 'top_k', count(top_k), count(*) FILTER (top_k < 1) FROM search_requests
UNION ALL
SELECT 'search_requests', 'refers_to', 'user_id', count(user_id), count(*) FILTER (
    user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM viewers WHERE user_id IS NOT NULL))
FROM search_requests
UNION ALL
SELECT 'vector_index', 'refers_to', 'id', count(id), count(*) FILTER (
    id IS NOT NULL AND trim(id) NOT IN (SELECT trim(game_id) FROM games_raw WHERE game_id IS NOT NULL))
FROM vector_index
