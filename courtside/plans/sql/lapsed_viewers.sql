SELECT v.user_id, v.plan, l.last_seen,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(l.last_seen)) / 86400e6) AS INTEGER) AS days_since
FROM (SELECT DISTINCT ON (user_id) user_id, plan, marketing_opt_in FROM viewers) v
JOIN (SELECT user_id, max(event_time) AS last_seen FROM silver_events
      WHERE user_id IS NOT NULL AND event_time < TIMESTAMPTZ '2026-05-01 00:00:00+00' GROUP BY user_id) l USING (user_id)
WHERE v.marketing_opt_in AND l.last_seen < TIMESTAMPTZ '2026-04-17 00:00:00+00'
