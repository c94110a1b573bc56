-- Good gold responses decoded into the 23 typed quote fields.
SELECT response_id,
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."timestamp"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."timestamp"') AS BIGINT) END AS "timestamp",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."metal"') = 'VARCHAR' THEN json_extract_string(body, '$."metal"') END AS "metal",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."currency"') = 'VARCHAR' THEN json_extract_string(body, '$."currency"') END AS "currency",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."exchange"') = 'VARCHAR' THEN json_extract_string(body, '$."exchange"') END AS "exchange",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."symbol"') = 'VARCHAR' THEN json_extract_string(body, '$."symbol"') END AS "symbol",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."prev_close_price"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."prev_close_price"') AS DOUBLE) END AS "prev_close_price",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."open_price"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."open_price"') AS DOUBLE) END AS "open_price",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."low_price"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."low_price"') AS DOUBLE) END AS "low_price",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."high_price"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."high_price"') AS DOUBLE) END AS "high_price",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."open_time"') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."open_time"') AS BIGINT) END AS "open_time",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price"') AS DOUBLE) END AS "price",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."ch"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."ch"') AS DOUBLE) END AS "ch",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."chp"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."chp"') AS DOUBLE) END AS "chp",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."ask"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."ask"') AS DOUBLE) END AS "ask",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."bid"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."bid"') AS DOUBLE) END AS "bid",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price_gram_24k"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price_gram_24k"') AS DOUBLE) END AS "price_gram_24k",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price_gram_22k"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price_gram_22k"') AS DOUBLE) END AS "price_gram_22k",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price_gram_21k"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price_gram_21k"') AS DOUBLE) END AS "price_gram_21k",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price_gram_20k"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price_gram_20k"') AS DOUBLE) END AS "price_gram_20k",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price_gram_18k"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price_gram_18k"') AS DOUBLE) END AS "price_gram_18k",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price_gram_16k"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price_gram_16k"') AS DOUBLE) END AS "price_gram_16k",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price_gram_14k"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price_gram_14k"') AS DOUBLE) END AS "price_gram_14k",
       CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT' AND json_type(body, '$."price_gram_10k"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(body, '$."price_gram_10k"') AS DOUBLE) END AS "price_gram_10k"
FROM landed_responses
WHERE source = 'gold' AND status < 400
