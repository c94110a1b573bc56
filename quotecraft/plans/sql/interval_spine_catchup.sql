-- Run intervals from the one holding earliest until a start passes the limit.
WITH f AS (
        SELECT series, CASE WHEN (e % 86400000000) <= 1800000000 THEN (e - e % 86400000000) - 86400000000 + 61200000000 WHEN (e % 86400000000) <= 61200000000 THEN (e - e % 86400000000) + 1800000000 ELSE (e - e % 86400000000) + 61200000000 END AS first_start,
               coalesce(epoch_us(latest), epoch_us(TIMESTAMP '2026-01-26 05:10:00')) AS lim
        FROM (SELECT series, epoch_us(earliest) AS e, latest FROM interval_bounds WHERE earliest IS NOT NULL) b
), days AS (
    SELECT series, first_start, lim, unnest(range(first_start - first_start % 86400000000, lim - lim % 86400000000 + 1, 86400000000)) AS d
    FROM f WHERE first_start <= lim
), starts AS (
    SELECT series, first_start, lim, d + 1800000000 AS st FROM days
    UNION ALL
    SELECT series, first_start, lim, d + 61200000000 FROM days
)
SELECT series, make_timestamp(st) AS interval_start,
       make_timestamp(CASE WHEN st % 86400000000 = 1800000000 THEN st + 59400000000 ELSE st + 27000000000 END) AS interval_end
FROM starts WHERE st >= first_start AND st <= lim
