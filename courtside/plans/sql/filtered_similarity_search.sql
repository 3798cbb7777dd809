SELECT request_id, CAST(rank AS INTEGER) AS rank, id, score, team FROM (
    SELECT r.request_id, x.id, list_dot_product(r.q, x.v) / (r.qn * x.n) AS score, x.metadata.team AS team, r.k,
           row_number() OVER (PARTITION BY r.request_id ORDER BY list_dot_product(r.q, x.v) / (r.qn * x.n) DESC, x.id) AS rank
    FROM valid_requests r JOIN valid_vectors x ON r.team_filter IS NULL OR x.metadata.team = trim(r.team_filter)
) t WHERE rank <= k
