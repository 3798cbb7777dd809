-- Events numbered into viewing sessions per (session_id, game_id), split at gaps over 30 minutes.
SELECT *, CAST(sum(start) OVER (PARTITION BY session_id, game_id ORDER BY event_time, event_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS seq
FROM (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS start
    FROM silver_events
    WHERE session_id IS NOT NULL AND game_id IS NOT NULL
    WINDOW w AS (PARTITION BY session_id, game_id ORDER BY event_time, event_id)
) s
