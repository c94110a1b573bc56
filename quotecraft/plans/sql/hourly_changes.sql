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
    SELECT *, lag(rounded_timestamp) OVER w AS prev_rounded_timestamp, lag(price) OVER w AS prev_price
    FROM hourly WHERE rounded_timestamp IS NOT NULL
    WINDOW w AS (PARTITION BY type, series, currency, unit ORDER BY rounded_timestamp)
), changed AS (
    SELECT *, TRY_CAST(printf('%.15g', (price - prev_price) / nullif(prev_price, 0) * 100) AS DECIMAL(5,2)) AS hr_change
    FROM paired WHERE prev_rounded_timestamp IS NOT NULL
)
-- Change of every bucket against the previous existing bucket of its key.
SELECT type, series, currency, unit, rounded_timestamp, price, prev_rounded_timestamp, prev_price, hr_change,
       CASE WHEN hr_change > 0 THEN '#188038' WHEN hr_change < 0 THEN '#D93025' ELSE '#5F6368' END AS hr_font_color,
       CASE WHEN hr_change > 0 THEN '#E6F4EA' WHEN hr_change < 0 THEN '#FCE8E6' ELSE '#F1F3F4' END AS hr_bg_color
FROM changed
