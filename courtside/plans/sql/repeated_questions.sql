SELECT norm, count(*) AS requests, count(DISTINCT user_id) AS users, min(asked_at) AS first_asked, max(asked_at) AS last_asked
FROM (SELECT *, trim(regexp_replace(lower(nfc_normalize(question)), '[\s\pZ]+', ' ', 'g')) AS norm FROM search_requests) t
GROUP BY norm HAVING count(*) >= 2
