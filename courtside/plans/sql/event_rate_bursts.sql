SELECT date_trunc('minute', second) AS minute, sum(n) AS messages, max(n) AS peak_per_second, max(n) > 5000 AS over_burst
FROM (SELECT date_trunc('second', kafka_ts) AS second, count(*) AS n FROM playback_messages GROUP BY ALL) s
GROUP BY ALL
