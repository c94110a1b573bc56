-- Feed types outside 'btc' and 'gold' in the combined table (none by construction).
WITH t AS (SELECT 'gold' AS type FROM raw_gold UNION ALL SELECT 'btc' FROM raw_coin)
SELECT type, CAST(count(*) AS BIGINT) AS n FROM t
WHERE type IS NOT NULL AND type NOT IN ('btc', 'gold')
GROUP BY type
