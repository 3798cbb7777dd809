-- Search requests with a valid query vector, its norm and the k to return.
SELECT request_id, top_k, team_filter, CAST(query_vector AS DOUBLE[]) AS q,
       sqrt(list_dot_product(CAST(query_vector AS DOUBLE[]), CAST(query_vector AS DOUBLE[]))) AS qn,
       CASE WHEN top_k >= 1 THEN top_k ELSE 3 END AS k
FROM search_requests
WHERE len(query_vector) = 64
  AND list_bool_and(list_transform(query_vector, lambda x: x IS NOT NULL AND isfinite(x)))
  AND list_bool_or(list_transform(query_vector, lambda x: x <> 0))
