-- Age of the newest load per raw table at 2026-01-26 05:10 UTC.
WITH m AS (
    SELECT 'bitcoin' AS source, max(create_at_bi) AS max_loaded_at FROM raw_coin
    UNION ALL SELECT 'gold', max(create_at_bi) FROM raw_gold
), a AS (
    SELECT source, max_loaded_at,
           CAST(trunc((epoch_us(TIMESTAMPTZ '2026-01-26 05:10:00+00') - epoch_us(max_loaded_at)) / 1000000.0) AS BIGINT) AS age_seconds
    FROM m
)
SELECT source, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NOT NULL AND age_seconds <= 7200 THEN 'pass' ELSE 'warn' END AS status
FROM a
