"""Quotes that were landed but never reached a raw price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft import schemas
from quotecraft.functions.time import epoch_to_instant, local_hour_of_instant
from quotecraft.operators.hourly import FEED_KEYS
from quotecraft.operators.staging import stage_btc, stage_gold
from quotecraft.sources.landing import coin_raw_rows, gold_raw_rows
from quotecraft.sources.sinks import append_raw, materialize
from quotecraft.sources.tables import new_run_dir

BUCKET = [*FEED_KEYS, "rounded_timestamp"]


def missing_hours(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Hours of a series with a candidate price and no stored one: the highest such price and their number.

    Both are staged rows with their hour. Each side is reduced to hours before
    they meet, and nulls in the keys equal each other.
    """
    priced = lambda df: df.where("price is not null and rounded_timestamp is not null")
    found = priced(candidates).groupBy(*BUCKET).agg(F.max("price").alias("price"), F.count("*").alias("quotes"))
    known = priced(stored).select(*[F.col(c).alias(f"_{c}") for c in BUCKET]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in BUCKET]
    return found.join(known, same, "left_anti").select(*BUCKET, "price", "quotes")


def recover_missing_hours(spark: SparkSession, landed: DataFrame, raw_gold: str, raw_coin: str) -> DataFrame:
    """Append the good landed quotes of all hours without a price to the raw tables at these paths.

    Returns the recovered hours. They are stored first and the quotes of each
    table appended in one step, so a run that broke off is finished by the next
    one, and a run after that finds nothing.
    """
    gold, coin = gold_raw_rows(landed), coin_raw_rows(landed)
    stored_gold, stored_coin = spark.read.schema(schemas.RAW_GOLD).parquet(raw_gold), spark.read.schema(schemas.RAW_COIN).parquet(raw_coin)
    found = missing_hours(stage_gold(gold, with_hour=True), stage_gold(stored_gold, with_hour=True)).unionAll(
        missing_hours(stage_btc(coin, with_hour=True), stage_btc(stored_coin, with_hour=True)))
    missing = materialize(spark, found, "missing_hours", "table", new_run_dir(spark, "recovery"))

    def belonging(rows: DataFrame, type_: str, price: str, **keys: F.Column) -> DataFrame:
        wanted = missing.where(F.col("type") == type_).select(*[F.col(k).alias(f"_{k}") for k in keys])
        return rows.where(F.col(price).isNotNull()).join(wanted, [F.col(f"_{k}").eqNullSafe(own) for k, own in keys.items()], "left_semi")

    append_raw(belonging(gold, "gold", "price", series=F.col("symbol"), currency=F.col("currency"),
                         rounded_timestamp=local_hour_of_instant(epoch_to_instant(F.col("timestamp")))), raw_gold)
    append_raw(belonging(coin, "btc", "USD", series=F.col("fsym"),
                         rounded_timestamp=local_hour_of_instant(F.col("create_at_bi"))), raw_coin)
    return missing
