-- Bronze events: declared fields typed strictly, UTC event time and the quarantine reason.
SELECT *,
       CASE WHEN json_type(TRY_CAST(raw_value AS JSON)) IS DISTINCT FROM 'OBJECT' THEN 'unparseable'
            WHEN event_id IS NULL THEN 'no_event_id'
            WHEN session_id IS NULL THEN 'no_session'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(trim("timestamp"), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)?')
                THEN timezone('UTC', try_strptime(substr(trim("timestamp"), 1, 19), '%Y-%m-%dT%H:%M:%S')
                     + to_microseconds(CAST(rpad(substr(coalesce(nullif(regexp_extract(trim("timestamp"), '\.(\d+)', 1), ''), '0'), 1, 6), 6, '0') AS BIGINT)))
           END AS event_time
    FROM (
        SELECT kafka_partition, kafka_offset, kafka_ts, value AS raw_value,
               CASE WHEN json_type(j, '$.event_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.event_id') AS BIGINT) END AS event_id,
               CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
               CASE WHEN json_type(j, '$.session_id') = 'VARCHAR' THEN json_extract_string(j, '$.session_id') END AS session_id,
               CASE WHEN json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.user_id') AS BIGINT) END AS user_id,
               CASE WHEN json_type(j, '$.game_id') = 'VARCHAR' THEN json_extract_string(j, '$.game_id') END AS game_id,
               CASE WHEN json_type(j, '$.region') = 'VARCHAR' THEN json_extract_string(j, '$.region') END AS region,
               CASE WHEN json_type(j, '$.device') = 'VARCHAR' THEN json_extract_string(j, '$.device') END AS device,
               CASE WHEN json_type(j, '$.position_s') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.position_s') AS BIGINT) END AS position_s,
               CASE WHEN json_type(j, '$.bitrate_kbps') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(j, '$.bitrate_kbps') AS BIGINT) END AS bitrate_kbps,
               CASE WHEN json_type(j, '$.client_ip') = 'VARCHAR' THEN json_extract_string(j, '$.client_ip') END AS client_ip,
               CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS "timestamp"
        FROM (SELECT *, CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS j
              FROM playback_messages) m
    ) f
) p
