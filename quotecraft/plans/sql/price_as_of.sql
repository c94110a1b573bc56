WITH hourly AS (
    SELECT symbol AS series, currency, '/oz' AS unit,
           date_trunc('hour', make_timestamp(("timestamp" + 25200) * 1000000)) AS rounded_timestamp, max(price) AS price
    FROM raw_gold
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY series, currency, unit ORDER BY rounded_timestamp DESC) AS rn
    FROM hourly
    WHERE rounded_timestamp IS NOT NULL AND rounded_timestamp <= TIMESTAMP '2026-01-20 12:00:00'
)
-- Latest gold bucket at or before 2026-01-20 12:00 local, with its age in hours.
SELECT series, currency, unit, rounded_timestamp, price,
       CAST(date_diff('hour', rounded_timestamp, TIMESTAMP '2026-01-20 12:00:00') AS BIGINT) AS age_hours
FROM ranked WHERE rn = 1
