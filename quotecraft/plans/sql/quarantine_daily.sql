-- Held-back responses per feed, UTC day and reason.
WITH r AS (
    SELECT source, endpoint, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS day,
           CASE WHEN status = 403 AND contains(body, 'Monthly API quota exceeded') THEN 'quota'
                WHEN status >= 400 OR status IS NULL THEN 'error'
                WHEN NOT coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) THEN 'malformed' END AS reason
    FROM landed_responses
)
SELECT source, day, reason, CAST(count(*) AS BIGINT) AS responses,
       CAST(count(DISTINCT endpoint) AS BIGINT) AS endpoints
FROM r WHERE reason IS NOT NULL
GROUP BY source, day, reason
