SELECT term, count(*) AS occurrences, count(DISTINCT request_id) AS requests
FROM (SELECT request_id, unnest(regexp_extract_all(lower(question), '[\pL\pN]+')) AS term FROM search_requests) t
GROUP BY term
