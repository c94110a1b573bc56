-- The stored file of every landed row: the table is delivered as one file.
SELECT response_id, source, fetched_at, 'landed_responses.parquet' AS file_name
FROM landed_responses
