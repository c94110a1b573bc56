-- Landed responses that must not be loaded, with the reason.
WITH r AS (
    SELECT response_id, source, status,
           CASE WHEN status = 403 AND contains(body, 'Monthly API quota exceeded') THEN 'quota'
                WHEN status >= 400 OR status IS NULL THEN 'error'
                WHEN NOT coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false) THEN 'malformed' END AS reason
    FROM landed_responses
)
SELECT * FROM r WHERE reason IS NOT NULL
