-- Correlation of daily close changes with those of bitcoin and gold.
WITH quotes AS (
    SELECT 'gold' AS type, symbol AS series, currency, '/oz' AS unit, price, make_timestamp(("timestamp" + 25200) * 1000000) AS quoted FROM raw_gold
    UNION ALL
    SELECT 'btc', fsym, 'USD', '/1 ' || lower(fsym), "USD", make_timestamp(epoch_us(create_at_bi) + 25200000000) FROM raw_coin
), closes AS (
    SELECT type, series, currency, unit, CAST(quoted AS DATE) AS day, price AS close FROM quotes
    WHERE quoted IS NOT NULL AND price >= 0 AND NOT isnan(price)
    QUALIFY row_number() OVER (PARTITION BY type, series, currency, unit, CAST(quoted AS DATE) ORDER BY quoted DESC, price DESC) = 1
), changes AS (
    SELECT b.type, b.series, b.currency, b.unit, b.day, b.close / a.close - 1 AS x
    FROM closes a JOIN closes b ON a.type = b.type AND a.series IS NOT DISTINCT FROM b.series
     AND a.currency IS NOT DISTINCT FROM b.currency AND a.unit IS NOT DISTINCT FROM b.unit AND b.day = a.day + 1
    WHERE a.close > 0 AND b.close > 0
), marks AS (
    SELECT 'bitcoin' AS benchmark, day, x AS y FROM changes WHERE type = 'btc' AND series = 'BTC'
    UNION ALL SELECT 'gold', day, x FROM changes WHERE type = 'gold' AND series = 'HUBX:XAUUSD' AND currency = 'USD'
)
SELECT type, series, currency, unit, benchmark, count(*) AS days,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM changes JOIN marks USING (day)
GROUP BY type, series, currency, unit, benchmark HAVING count(*) >= 3
