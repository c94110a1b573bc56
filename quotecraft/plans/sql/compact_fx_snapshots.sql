-- Snapshots per day of their key and base.
WITH keys AS (
    SELECT DISTINCT json_extract_string(body, '$.base') AS base, strftime(make_timestamp(epoch_us(fetched_at)), '%Y-%m-%d_%H-%M-%S') AS snapshot
    FROM landed_responses
    WHERE source = 'fx' AND status < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.base') = 'VARCHAR' END
)
SELECT CAST(left(snapshot, 10) AS DATE) AS day, base, count(*) AS snapshots, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot
FROM keys GROUP BY ALL
