-- Staged gold quotes with a negative price, one row per copy.
SELECT symbol AS series, currency, price, make_timestamp(("timestamp" + 25200) * 1000000) AS "timestamp"
FROM raw_gold WHERE price < 0
