-- Index rows with 64 finite numbers and a non-zero norm, as doubles, with their norm.
SELECT id, metadata, indexed_at, CAST("values" AS DOUBLE[]) AS v,
       sqrt(list_dot_product(CAST("values" AS DOUBLE[]), CAST("values" AS DOUBLE[]))) AS n
FROM vector_index
WHERE len("values") = 64
  AND list_bool_and(list_transform("values", lambda x: x IS NOT NULL AND isfinite(x)))
  AND list_bool_or(list_transform("values", lambda x: x <> 0))
