-- Newest numeric rate per base and quote currency: latest quote time, then greatest landing id.
WITH good AS (
    SELECT response_id, body, strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d_%H-%M-%S') AS snapshot
    FROM landed_responses
    WHERE source = 'fx' AND status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
      AND json_type(body, '$.base') = 'VARCHAR' AND json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
      AND json_type(body, '$.rates') = 'OBJECT' END
), rates AS (
    SELECT response_id, json_extract_string(body, '$.base') AS base, CAST(json_extract(body, '$.timestamp') AS BIGINT) AS "timestamp",
           snapshot, unnest(map_entries(CAST(json_extract(body, '$.rates') AS MAP(VARCHAR, JSON)))) AS r
    FROM good
)
SELECT base, r.key AS currency, CAST(r.value AS DOUBLE) AS rate, "timestamp", snapshot
FROM rates
WHERE json_type(r.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
QUALIFY row_number() OVER (PARTITION BY base, r.key ORDER BY "timestamp" DESC, response_id DESC) = 1
