-- Good coin responses decoded: ticker from the request path, USD and THB from the body.
SELECT response_id, CASE WHEN regexp_matches(endpoint, '[?&]fsym=') THEN regexp_extract(endpoint, '[?&]fsym=([^&#]*)', 1) END AS fsym,
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."USD"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."USD"') AS DOUBLE) END AS "USD",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."THB"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."THB"') AS DOUBLE) END AS "THB"
FROM landed_responses
WHERE source = 'coin' AND status < 400
