-- Top-level members of good response bodies by feed, name and JSON type.
WITH good AS (
    SELECT source, fetched_at, body FROM landed_responses
    WHERE status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), fields AS (
    SELECT source, fetched_at, unnest(map_entries(CAST(CAST(body AS JSON) AS MAP(VARCHAR, JSON)))) AS m FROM good
), typed AS (
    SELECT source, fetched_at, m.key AS field,
           CASE WHEN m.value IS NULL THEN 'null'
                ELSE CASE json_type(m.value) WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END END AS value_type
    FROM fields
)
SELECT source, field, value_type, count(*) AS responses, any_value(n) AS feed_responses, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen,
       CASE source WHEN 'coin' THEN field IN ('USD', 'THB') WHEN 'fx' THEN field IN ('timestamp', 'base', 'rates')
            WHEN 'gold' THEN field IN (SELECT column_name FROM (DESCRIBE raw_gold) WHERE column_name <> 'create_at_bi') ELSE false END AS loaded
FROM typed JOIN (SELECT source, count(*) AS n FROM good GROUP BY source) USING (source)
GROUP BY source, field, value_type
