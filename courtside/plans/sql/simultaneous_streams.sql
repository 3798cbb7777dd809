WITH watched AS (SELECT user_id, session_id, start_time, end_time FROM viewing_sessions WHERE user_id IS NOT NULL),
peaks AS (
    SELECT a.user_id, a.start_time AS moment, count(DISTINCT b.session_id) AS n
    FROM (SELECT DISTINCT user_id, start_time FROM watched) a
    JOIN watched b ON a.user_id = b.user_id AND b.start_time <= a.start_time AND b.end_time >= a.start_time
    GROUP BY ALL
),
instants AS (SELECT user_id, start_time AS moment FROM watched UNION SELECT user_id, end_time FROM watched),
spans AS (SELECT user_id, moment, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) AS next_moment FROM instants),
shared AS (
    SELECT s.user_id, s.moment, s.next_moment
    FROM spans s JOIN watched b ON s.user_id = b.user_id AND b.start_time <= s.moment AND b.end_time >= s.next_moment
    GROUP BY ALL HAVING count(DISTINCT b.session_id) >= 2
)
SELECT p.user_id, p.peak_streams, p.peak_time, coalesce(o.overlap_s, 0.0) AS overlap_s
FROM (SELECT user_id, max(n) AS peak_streams, arg_max(moment, (n, -epoch_us(moment))) AS peak_time FROM peaks GROUP BY user_id) p
LEFT JOIN (SELECT user_id, sum(epoch_us(next_moment) - epoch_us(moment)) / 1e6 AS overlap_s FROM shared GROUP BY user_id) o USING (user_id)
