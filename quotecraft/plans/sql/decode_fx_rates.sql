-- Good exchange-rate responses decoded, rates kept as a map.
SELECT response_id,
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."timestamp"') AS BIGINT) END AS "timestamp",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."base"') = 'VARCHAR' THEN json_extract_string(body, '$."base"') END AS base,
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
            THEN CAST(json_extract(body, '$.rates') AS MAP(VARCHAR, DOUBLE)) END AS rates,
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$.rates') = 'OBJECT'
            THEN CAST(cardinality(CAST(json_extract(body, '$.rates') AS MAP(VARCHAR, DOUBLE))) AS INTEGER) END AS n_rates
FROM landed_responses
WHERE source = 'fx' AND status < 400
