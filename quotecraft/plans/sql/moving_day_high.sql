-- Hourly maxima beside the highest of the same key in the 23 hours before and the hour itself.
WITH hourly AS (
    SELECT 'gold' AS type, symbol AS series, currency, '/oz' AS unit,
           date_trunc('hour', make_timestamp(("timestamp" + 25200) * 1000000)) AS rounded_timestamp, max(price) AS price
    FROM raw_gold GROUP BY ALL
    UNION ALL
    SELECT 'btc', fsym, 'USD', '/1 ' || lower(fsym), date_trunc('hour', make_timestamp(epoch_us(create_at_bi) + 25200000000)), max("USD")
    FROM raw_coin GROUP BY ALL
)
SELECT type, series, currency, unit, rounded_timestamp, price,
       max(price) OVER (PARTITION BY type, series, currency, unit ORDER BY rounded_timestamp
                        RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW) AS high_24h
FROM hourly WHERE rounded_timestamp IS NOT NULL
