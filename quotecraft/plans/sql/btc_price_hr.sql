-- Hourly maximum coin price per coin and Bangkok local hour.
SELECT fsym AS series, max("USD") AS price, 'USD' AS currency, '/1 ' || lower(fsym) AS unit,
       date_trunc('hour', make_timestamp(epoch_us(create_at_bi) + 25200000000)) AS rounded_timestamp
FROM raw_coin
GROUP BY fsym, date_trunc('hour', make_timestamp(epoch_us(create_at_bi) + 25200000000))
