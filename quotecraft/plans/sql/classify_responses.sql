-- Outcome of every landed response.
SELECT response_id, source, status,
       CASE WHEN status < 400 THEN 'ok'
            WHEN status = 403 AND contains(body, 'Monthly API quota exceeded') THEN 'quota'
            ELSE 'error' END AS outcome
FROM landed_responses
