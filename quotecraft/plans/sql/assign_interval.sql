-- Twice-daily UTC interval of every gold quote: (00:30, 17:00] or (17:00, 00:30].
WITH q AS (SELECT symbol, "timestamp", "timestamp" * 1000000 AS m FROM raw_gold WHERE "timestamp" IS NOT NULL),
p AS (SELECT symbol, "timestamp", m - m % 86400000000 AS day_us, m % 86400000000 AS tod FROM q),
s AS (SELECT symbol, "timestamp", CASE WHEN tod <= 1800000000 THEN day_us - 86400000000 + 61200000000 WHEN tod <= 61200000000 THEN day_us + 1800000000 ELSE day_us + 61200000000 END AS st FROM p)
SELECT symbol, "timestamp", make_timestamp(st) AS interval_start,
       make_timestamp(CASE WHEN st % 86400000000 = 1800000000 THEN st + 59400000000 ELSE st + 27000000000 END) AS interval_end
FROM s
