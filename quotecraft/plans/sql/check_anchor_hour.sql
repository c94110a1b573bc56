WITH btc AS (WITH hourly AS (
    SELECT series, currency, unit, ts, max(price) AS price
    FROM (SELECT fsym AS series, 'USD' AS currency, '/1 ' || lower(fsym) AS unit, "USD" AS price,
               date_trunc('hour', make_timestamp(epoch_us(create_at_bi) + 25200000000)) AS ts FROM raw_coin) s
    WHERE ts IS NOT NULL
    GROUP BY ALL
), cur AS (
    SELECT *, row_number() OVER (PARTITION BY series, currency, unit ORDER BY ts DESC) AS rn FROM hourly
), prev AS (
    SELECT h.series, h.currency, h.unit, h.ts, h.price,
           row_number() OVER (PARTITION BY h.series, h.currency, h.unit ORDER BY h.ts DESC) AS rn
    FROM hourly h JOIN cur c
      ON h.series IS NOT DISTINCT FROM c.series AND h.currency IS NOT DISTINCT FROM c.currency
     AND h.unit IS NOT DISTINCT FROM c.unit AND c.rn = 1 AND h.ts < c.ts
), base AS (
    SELECT *, row_number() OVER (PARTITION BY series, currency, unit ORDER BY ts DESC) AS rn
    FROM hourly WHERE ts <= TIMESTAMP '2026-01-26 07:00:00'
), snap AS (
    SELECT c.series, c.currency, c.unit, TIMESTAMP '2026-01-26 07:00:00' AS open_time, b.price AS open_price, b.ts AS open_price_timestamp,
           c.price AS current_price, c.ts AS current_price_timestamp,
           p.price AS prev_hr_price, p.ts AS prev_hr_price_timestamp
    FROM cur c
    JOIN base b ON b.rn = 1 AND b.series IS NOT DISTINCT FROM c.series
               AND b.currency IS NOT DISTINCT FROM c.currency AND b.unit IS NOT DISTINCT FROM c.unit
    JOIN prev p ON p.rn = 1 AND p.series IS NOT DISTINCT FROM c.series
               AND p.currency IS NOT DISTINCT FROM c.currency AND p.unit IS NOT DISTINCT FROM c.unit
    WHERE c.rn = 1
), changed AS (
    SELECT *, TRY_CAST(printf('%.15g', (current_price - open_price) / nullif(open_price, 0) * 100) AS DECIMAL(5,2)) AS "one-day-change",
           TRY_CAST(printf('%.15g', (current_price - prev_hr_price) / nullif(prev_hr_price, 0) * 100) AS DECIMAL(5,2)) AS "one-hr-change"
    FROM snap
) SELECT 'btc' AS type, * FROM changed),
gold AS (WITH hourly AS (
    SELECT series, currency, unit, ts, max(price) AS price
    FROM (SELECT symbol AS series, currency, '/oz' AS unit, price,
               date_trunc('hour', make_timestamp(("timestamp" + 25200) * 1000000)) AS ts FROM raw_gold) s
    WHERE ts IS NOT NULL
    GROUP BY ALL
), cur AS (
    SELECT *, row_number() OVER (PARTITION BY series, currency, unit ORDER BY ts DESC) AS rn FROM hourly
), prev AS (
    SELECT h.series, h.currency, h.unit, h.ts, h.price,
           row_number() OVER (PARTITION BY h.series, h.currency, h.unit ORDER BY h.ts DESC) AS rn
    FROM hourly h JOIN cur c
      ON h.series IS NOT DISTINCT FROM c.series AND h.currency IS NOT DISTINCT FROM c.currency
     AND h.unit IS NOT DISTINCT FROM c.unit AND c.rn = 1 AND h.ts < c.ts
), base AS (
    SELECT *, row_number() OVER (PARTITION BY series, currency, unit ORDER BY ts DESC) AS rn
    FROM hourly WHERE ts <= TIMESTAMP '2026-01-26 03:00:00'
), snap AS (
    SELECT c.series, c.currency, c.unit, TIMESTAMP '2026-01-26 03:00:00' AS close_time, b.price AS close_price, b.ts AS close_price_timestamp,
           c.price AS current_price, c.ts AS current_price_timestamp,
           p.price AS prev_hr_price, p.ts AS prev_hr_price_timestamp
    FROM cur c
    JOIN base b ON b.rn = 1 AND b.series IS NOT DISTINCT FROM c.series
               AND b.currency IS NOT DISTINCT FROM c.currency AND b.unit IS NOT DISTINCT FROM c.unit
    JOIN prev p ON p.rn = 1 AND p.series IS NOT DISTINCT FROM c.series
               AND p.currency IS NOT DISTINCT FROM c.currency AND p.unit IS NOT DISTINCT FROM c.unit
    WHERE c.rn = 1
), changed AS (
    SELECT *, TRY_CAST(printf('%.15g', (current_price - close_price) / nullif(close_price, 0) * 100) AS DECIMAL(5,2)) AS "one-day-change",
           TRY_CAST(printf('%.15g', (current_price - prev_hr_price) / nullif(prev_hr_price, 0) * 100) AS DECIMAL(5,2)) AS "one-hr-change"
    FROM snap
) SELECT 'gold' AS type, * FROM changed)
-- Snapshot rows whose anchor is off: coin open not in hour 0 UTC, gold close not in hour 3 local.
SELECT type, series, currency, unit, open_time AS anchor_time FROM btc
WHERE hour(open_time - INTERVAL 7 HOUR) <> 0
UNION ALL
SELECT type, series, currency, unit, close_time FROM gold
WHERE hour(close_time) <> 3
