-- Landed responses that are equal in all but their id, under the smallest one.
SELECT min(response_id) AS response_id, source, endpoint, status, fetched_at, count(*) AS landings
FROM landed_responses GROUP BY source, endpoint, status, body, fetched_at HAVING count(*) > 1
