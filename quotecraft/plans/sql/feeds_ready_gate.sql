-- New rows per feed since the 2026-01-26 04:00 UTC refresh; ready only when every feed has some.
WITH f AS (
    SELECT 'bitcoin' AS feed, count(*) FILTER (WHERE create_at_bi > TIMESTAMPTZ '2026-01-26 04:00:00+00') AS new_rows,
           max(create_at_bi) AS last_loaded_at FROM raw_coin
    UNION ALL
    SELECT 'gold', count(*) FILTER (WHERE create_at_bi > TIMESTAMPTZ '2026-01-26 04:00:00+00'),
           max(create_at_bi) FROM raw_gold
)
SELECT feed, CAST(new_rows AS BIGINT) AS new_rows, last_loaded_at,
       min(new_rows >= 1) OVER () AS ready
FROM f
