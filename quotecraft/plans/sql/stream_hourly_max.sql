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
)
-- Hourly maxima of both feeds, null hours kept as their own bucket.
SELECT type, series, price, currency, unit, rounded_timestamp FROM hourly
