-- Scheduled intervals without a quote of their series, joined to stretches where they follow each other.
WITH spine AS (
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
), quotes AS (
    SELECT symbol AS series, make_timestamp("timestamp" * 1000000) AS at FROM raw_gold
    UNION ALL
    SELECT fsym, make_timestamp(epoch_us(create_at_bi)) FROM raw_coin
), spans AS (
    SELECT DISTINCT interval_start, interval_end FROM spine
), filled AS (
    SELECT DISTINCT q.series, s.interval_start FROM quotes q JOIN spans s ON q.at > s.interval_start AND q.at <= s.interval_end
), empty AS (
    SELECT *, row_number() OVER (PARTITION BY series ORDER BY interval_start) AS k, whole
    FROM (SELECT *, row_number() OVER (PARTITION BY series ORDER BY interval_start) AS whole FROM spine
          WHERE interval_end <= TIMESTAMP '2026-01-26 05:10:00')
    WHERE (series, interval_start) NOT IN (SELECT (series, interval_start) FROM filled WHERE series IS NOT NULL)
)
SELECT series, min(interval_start) AS backfill_start, max(interval_end) AS backfill_end, count(*) AS intervals
FROM empty GROUP BY series, whole - k
