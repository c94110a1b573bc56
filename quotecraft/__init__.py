"""quotecraft: market-price quote pipelines on Apache Spark.

Decodes landed vendor responses, normalises coin and gold quotes to local
time, rolls them up by hour, computes as-of day and hour changes for any
number of series, checks quality and freshness, and publishes marts,
exports and alert rows, in batch or with Structured Streaming.
"""
