-- FX snapshots keyed by base and UTC load second; the greatest response id of a key wins.
WITH c AS (
    SELECT response_id,
           json_extract_string(body, '$.base') AS base,
           strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d_%H-%M-%S') AS snapshot,
           CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(body, '$.timestamp') AS BIGINT) END AS "timestamp",
           CASE WHEN json_type(body, '$.rates') = 'OBJECT'
                THEN CAST(json_extract(body, '$.rates') AS MAP(VARCHAR, DOUBLE)) END AS rates,
           make_timestamptz(epoch_us(fetched_at) - epoch_us(fetched_at) % 1000000) AS create_at_bi
    FROM landed_responses
    WHERE source = 'fx' AND status < 400 AND coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false)
      AND json_type(body, '$.base') = 'VARCHAR'
), r AS (
    SELECT *, row_number() OVER (PARTITION BY base, snapshot ORDER BY response_id DESC) AS rn FROM c
)
SELECT base, snapshot, "timestamp", rates, create_at_bi FROM r WHERE rn = 1
