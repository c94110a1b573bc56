-- Null staged price and time counts per model and column.
WITH c AS (
    SELECT 'stg_select_btc' AS model, 'price' AS column_name, count(*) FILTER (WHERE "USD" IS NULL) AS failures FROM raw_coin
    UNION ALL SELECT 'stg_select_btc', 'timestamp', count(*) FILTER (WHERE create_at_bi IS NULL) FROM raw_coin
    UNION ALL SELECT 'stg_convert_gold_timestamp', 'price', count(*) FILTER (WHERE price IS NULL) FROM raw_gold
    UNION ALL SELECT 'stg_convert_gold_timestamp', 'timestamp', count(*) FILTER (WHERE "timestamp" IS NULL) FROM raw_gold
)
SELECT model, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'error' END AS status
FROM c
