-- Gold quotes in the staged shape: epoch seconds shown as Bangkok wall time (UTC+7).
SELECT 'gold' AS type, symbol AS series, price, currency, '/oz' AS unit,
       make_timestamp(("timestamp" + 25200) * 1000000) AS "timestamp"
FROM raw_gold
