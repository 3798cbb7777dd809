SELECT a.id AS id_a, b.id AS id_b, list_dot_product(a.v, b.v) / (a.n * b.n) AS score,
       CASE WHEN a.metadata.team IS NULL OR b.metadata.team IS NULL THEN NULL ELSE a.metadata.team = b.metadata.team END AS same_team
FROM valid_vectors a JOIN valid_vectors b ON a.id < b.id
WHERE list_dot_product(a.v, b.v) / (a.n * b.n) >= 0.999
