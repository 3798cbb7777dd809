SELECT request_id, CAST(len(query_vector) AS INTEGER) AS dims,
       CASE WHEN query_vector IS NULL THEN 'missing'
            WHEN len(query_vector) <> 64 THEN 'wrong_length'
            WHEN NOT list_bool_and(list_transform(query_vector, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'not_finite'
            WHEN list_bool_and(list_transform(query_vector, lambda x: x = 0)) THEN 'zero'
            ELSE 'ok' END AS status
FROM search_requests
