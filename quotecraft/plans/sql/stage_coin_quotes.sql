-- Coin quotes in the staged shape: load time shown as Bangkok wall time (UTC+7).
SELECT 'btc' AS type, fsym AS series, "USD" AS price, 'USD' AS currency,
       '/1 ' || lower(fsym) AS unit,
       make_timestamp(epoch_us(create_at_bi) + 25200000000) AS "timestamp"
FROM raw_coin
