-- Freshness per series at 2026-01-26 05:10 UTC.
WITH m AS (
    SELECT 'gold' AS type, symbol AS series, count(*) AS rows, max(create_at_bi) AS max_loaded_at
    FROM raw_gold WHERE symbol IS NOT NULL GROUP BY symbol
    UNION ALL
    SELECT 'btc', fsym, count(*), max(create_at_bi) FROM raw_coin WHERE fsym IS NOT NULL GROUP BY fsym
), a AS (
    SELECT type, series, CAST(rows AS BIGINT) AS rows, max_loaded_at,
           CAST(trunc((epoch_us(TIMESTAMPTZ '2026-01-26 05:10:00+00') - epoch_us(max_loaded_at)) / 1000000.0) AS BIGINT) AS age_seconds
    FROM m
)
SELECT type, series, rows, max_loaded_at, age_seconds,
       CASE WHEN age_seconds <= 7200 THEN 'pass' ELSE 'warn' END AS status
FROM a
