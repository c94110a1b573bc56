-- Landed responses per feed, UTC day and outcome.
SELECT source, CAST(make_timestamp(epoch_us(fetched_at)) AS DATE) AS day,
       CASE WHEN status < 400 THEN 'ok'
            WHEN status = 403 AND contains(body, 'Monthly API quota exceeded') THEN 'quota'
            ELSE 'error' END AS outcome,
       CAST(count(*) AS BIGINT) AS responses, CAST(count(DISTINCT endpoint) AS BIGINT) AS endpoints
FROM landed_responses
GROUP BY ALL
