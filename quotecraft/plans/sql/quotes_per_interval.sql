-- Quote count and highest price per gold series, currency and twice-daily interval.
WITH q AS (SELECT symbol, currency, price, "timestamp" * 1000000 AS m FROM raw_gold WHERE "timestamp" IS NOT NULL),
p AS (SELECT symbol, currency, price, m - m % 86400000000 AS day_us, m % 86400000000 AS tod FROM q),
s AS (SELECT symbol, currency, price, CASE WHEN tod <= 1800000000 THEN day_us - 86400000000 + 61200000000 WHEN tod <= 61200000000 THEN day_us + 1800000000 ELSE day_us + 61200000000 END AS st FROM p)
SELECT symbol, currency, make_timestamp(st) AS interval_start,
       make_timestamp(CASE WHEN st % 86400000000 = 1800000000 THEN st + 59400000000 ELSE st + 27000000000 END) AS interval_end,
       CAST(count(*) AS BIGINT) AS quotes, max(price) AS max_price
FROM s GROUP BY ALL
