-- First, highest, lowest and last usable price of every series in each Bangkok day.
WITH quotes AS (
    SELECT 'gold' AS type, symbol AS series, currency, '/oz' AS unit, price,
           make_timestamp("timestamp" * 1000000) + INTERVAL 7 HOUR AS quoted_at
    FROM raw_gold
    UNION ALL
    SELECT 'btc', fsym, 'USD', '/1 ' || lower(fsym), "USD", make_timestamp(epoch_us(create_at_bi)) + INTERVAL 7 HOUR
    FROM raw_coin
), ranked AS (
    SELECT *, CAST(quoted_at AS DATE) AS day,
           row_number() OVER (PARTITION BY type, series, currency, unit, CAST(quoted_at AS DATE) ORDER BY quoted_at, price DESC) AS from_first,
           row_number() OVER (PARTITION BY type, series, currency, unit, CAST(quoted_at AS DATE) ORDER BY quoted_at DESC, price DESC) AS from_last
    FROM quotes
    WHERE quoted_at IS NOT NULL AND price >= 0 AND NOT isnan(price)
)
SELECT type, series, currency, unit, day, max(price) FILTER (from_first = 1) AS open_price, max(price) AS high_price,
       min(price) AS low_price, max(price) FILTER (from_last = 1) AS close_price
FROM ranked
GROUP BY type, series, currency, unit, day
