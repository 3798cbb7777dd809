SELECT date_trunc('hour', indexed_at) AS hour, count(*) AS "rows", quantile_cont(lag_s, 0.95) AS p95_lag_s,
       max(lag_s) AS max_lag_s, count_if(lag_s >= 300) AS breaches
FROM (SELECT indexed_at, (epoch_us(indexed_at) - epoch_us(event_time)) / 1e6 AS lag_s FROM vector_index) t
GROUP BY ALL
