-- Gold quotes loaded more than two hours after their quote instant.
WITH d AS (
    SELECT symbol, currency, "timestamp", create_at_bi,
           CAST(trunc((epoch_us(create_at_bi) - "timestamp" * 1000000) / 1000000.0) AS BIGINT) AS delay_seconds
    FROM raw_gold WHERE "timestamp" IS NOT NULL
)
SELECT * FROM d WHERE delay_seconds > 7200
