"""Staging: raw quote tables normalised to one shared shape.

Both feeds become ``type, series, price, currency, unit, timestamp`` where
``timestamp`` is the quote time as local wall time without a zone. These are
narrow projections: Catalyst prunes the raw scan to the columns used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.functions.time import LOCAL_ZONE, epoch_to_instant, local_hour_of_instant, to_local

STAGED_COLUMNS = ["type", "series", "price", "currency", "unit", "timestamp"]


def stage_btc(raw_coin: DataFrame, zone: str = LOCAL_ZONE, with_hour: bool = False) -> DataFrame:
    """Coin quotes: price is ``USD``; the load time is also the quote time.

    ``unit`` reads ``/1 <ticker>`` in lower case; ``THB`` is dropped. With
    ``with_hour`` the local hour bucket is added as ``rounded_timestamp``,
    computed from the instant (cheaper than re-reading the wall time).
    """
    hour = [local_hour_of_instant(F.col("create_at_bi"), zone).alias("rounded_timestamp")] if with_hour else []
    return raw_coin.select(
        F.lit("btc").alias("type"),
        F.col("fsym").alias("series"),
        F.col("USD").alias("price"),
        F.lit("USD").alias("currency"),
        F.concat(F.lit("/1 "), F.lower(F.col("fsym"))).alias("unit"),
        to_local(F.col("create_at_bi"), zone).alias("timestamp"),
        *hour,
    )


def stage_gold(raw_gold: DataFrame, zone: str = LOCAL_ZONE, with_hour: bool = False) -> DataFrame:
    """Gold quotes: the quote's epoch seconds become local wall time.

    Price and currency are kept as stored (``usd`` and ``USD`` stay apart);
    negative, zero and null prices pass through for the checks to see. With
    ``with_hour`` the local hour bucket is added as ``rounded_timestamp``.
    """
    instant = epoch_to_instant(F.col("timestamp"))
    hour = [local_hour_of_instant(instant, zone).alias("rounded_timestamp")] if with_hour else []
    return raw_gold.select(
        F.lit("gold").alias("type"),
        F.col("symbol").alias("series"),
        F.col("price"),
        F.col("currency"),
        F.lit("/oz").alias("unit"),
        to_local(instant, zone).alias("timestamp"),
        *hour,
    )


def union_prices(*staged: DataFrame) -> DataFrame:
    """``UNION ALL`` of staged feeds, duplicates kept (and hour buckets, when all carry them)."""
    cols = STAGED_COLUMNS + (["rounded_timestamp"] if all("rounded_timestamp" in d.columns for d in staged) else [])
    out = staged[0].select(*cols)
    for df in staged[1:]:
        out = out.unionByName(df.select(*cols))
    return out


def filter_before(df: DataFrame, ts: str, cutoff, strict: bool = False) -> DataFrame:
    """Keep rows whose ``ts`` is before (``strict``) or at/before a cutoff Column or value."""
    c = cutoff if isinstance(cutoff, F.Column) else F.lit(cutoff)
    return df.where(F.col(ts) < c) if strict else df.where(F.col(ts) <= c)
