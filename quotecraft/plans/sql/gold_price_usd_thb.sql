-- Gold quotes in dollars and baht by as-of joins with the rates of dollar-based responses.
WITH good AS (
    SELECT response_id, body FROM landed_responses
    WHERE source = 'fx' AND status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
      AND json_type(body, '$.base') = 'VARCHAR' AND json_extract_string(body, '$.base') = 'USD'
      AND json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.rates') = 'OBJECT' END
), listed AS (
    SELECT response_id, CAST(json_extract(body, '$.timestamp') AS BIGINT) AS since,
           unnest(map_entries(CAST(json_extract(body, '$.rates') AS MAP(VARCHAR, JSON)))) AS r
    FROM good
), rates AS (
    SELECT upper(r.key) AS code, since, CAST(r.value AS DOUBLE) AS rate FROM listed
    WHERE json_type(r.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(r.value AS DOUBLE) > 0
    QUALIFY row_number() OVER (PARTITION BY upper(r.key), since ORDER BY response_id DESC) = 1
), quotes AS (
    SELECT symbol, metal, currency, "timestamp", price, upper(currency) AS code FROM raw_gold
), own AS (
    SELECT q.*, r.rate FROM quotes q ASOF LEFT JOIN rates r ON q.code = r.code AND q."timestamp" >= r.since
), dollars AS (
    SELECT *, CASE WHEN code = 'USD' THEN price ELSE price / rate END AS price_usd FROM own
)
SELECT symbol, metal, currency, d."timestamp", price, price_usd,
       CASE WHEN d.code = 'THB' THEN price ELSE price_usd * b.rate END AS price_thb
FROM dollars d ASOF LEFT JOIN (SELECT since, rate FROM rates WHERE code = 'THB') b ON d."timestamp" >= b.since
