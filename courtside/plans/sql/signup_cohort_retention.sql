WITH v AS (SELECT DISTINCT ON (user_id) user_id, strftime(signup_at, '%Y-%m') AS cohort FROM viewers),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM v GROUP BY cohort),
act AS (SELECT v.cohort, strftime(e.event_time, '%Y-%m') AS month, count(DISTINCT e.user_id) AS active
        FROM silver_events e JOIN v ON v.user_id = e.user_id GROUP BY ALL)
SELECT act.cohort, act.month, sizes.cohort_size, act.active, act.active / sizes.cohort_size AS retention
FROM act JOIN sizes USING (cohort)
