-- Raw gold rows equal in all 24 columns that occur more than once.
SELECT symbol, "timestamp", price, create_at_bi, CAST(count(*) AS BIGINT) AS copies
FROM raw_gold
GROUP BY "timestamp", metal, currency, exchange, symbol, prev_close_price, open_price, low_price, high_price, open_time, price, ch, chp, ask, bid, price_gram_24k, price_gram_22k, price_gram_21k, price_gram_20k, price_gram_18k, price_gram_16k, price_gram_14k, price_gram_10k, create_at_bi
HAVING count(*) > 1
