WITH q AS (SELECT q, qn FROM valid_requests ORDER BY request_id LIMIT 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank, id, score, metadata FROM (
    SELECT id, metadata, list_dot_product(v, q.q) / (n * q.qn) AS score FROM valid_vectors, q
    ORDER BY score DESC, id LIMIT 10
) t
