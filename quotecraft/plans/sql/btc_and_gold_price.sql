-- Every staged gold and coin quote, duplicates kept.
SELECT 'gold' AS type, symbol AS series, price, currency, '/oz' AS unit,
       make_timestamp(("timestamp" + 25200) * 1000000) AS "timestamp"
FROM raw_gold
UNION ALL
SELECT 'btc', fsym, "USD", 'USD', '/1 ' || lower(fsym),
       make_timestamp(epoch_us(create_at_bi) + 25200000000)
FROM raw_coin
