WITH staged AS (
    SELECT 'gold' AS type, symbol AS series, currency, '/oz' AS unit, price,
           date_trunc('hour', make_timestamp(("timestamp" + 25200) * 1000000)) AS rounded_timestamp
    FROM raw_gold
    UNION ALL
    SELECT 'btc', fsym, 'USD', '/1 ' || lower(fsym), "USD",
           date_trunc('hour', make_timestamp(epoch_us(create_at_bi) + 25200000000))
    FROM raw_coin
), hourly AS (
    SELECT type, series, currency, unit, rounded_timestamp, max(price) AS price
    FROM staged
    GROUP BY type, series, currency, unit, rounded_timestamp
),
paired AS (
    SELECT type, series, currency, unit, rounded_timestamp,
           lag(rounded_timestamp) OVER (PARTITION BY type, series, currency, unit ORDER BY rounded_timestamp) AS prev
    FROM hourly WHERE rounded_timestamp IS NOT NULL
)
-- Stretches of missing hours between consecutive buckets.
SELECT type, series, currency, unit, prev AS gap_start, rounded_timestamp AS gap_end,
       CAST(date_diff('hour', prev, rounded_timestamp) - 1 AS BIGINT) AS missing_hours
FROM paired
WHERE prev IS NOT NULL AND rounded_timestamp - prev > INTERVAL 1 HOUR
