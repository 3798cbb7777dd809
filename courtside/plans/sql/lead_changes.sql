WITH s AS (
    SELECT game_id, seq, home_score - away_score AS diff,
           CASE WHEN home_score > away_score THEN 1 WHEN home_score < away_score THEN -1 END AS leader
    FROM usable_snapshots
), p AS (
    SELECT *, last_value(leader IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM s
)
SELECT game_id, count(*) AS polls, count_if(leader IS NOT NULL AND prev IS NOT NULL AND leader <> prev) AS lead_changes,
       greatest(max(diff), 0) AS max_home_lead, greatest(max(-diff), 0) AS max_away_lead
FROM p GROUP BY game_id
