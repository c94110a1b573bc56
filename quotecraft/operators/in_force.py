"""As-of joins: every row with the value that was in force at its own time.

History and rows meet by hour. The small history is first extended to every
hour that rows ask about, each with the value carried into it and the changes
within it; rows then join on equal keys and hours and pick the last change at
or before their own second. A busy key is thus split by hour, and no window or
sort ever holds the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 3600


def slot(seconds: Column) -> Column:
    """The hour of an epoch second, as a number that never falls as time rises."""
    return F.floor(seconds / F.lit(SLOT_SECONDS))


def changes_by_slot(history: DataFrame, asked: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, slot, changes``: the changes that matter to rows of each slot, oldest first.

    ``history`` has one row per key and ``since`` (epoch seconds) with its
    ``value``; ``asked`` has the keys and slots that rows need. A slot's list
    starts with the last change before it, however old. Null keys are left out.
    """
    made = (history.select(*keys, slot(F.col("since")).alias("slot"), F.struct("since", "value").alias("change"))
            .groupBy(*keys, "slot").agg(F.sort_array(F.collect_list("change")).alias("within")))
    every = (made.unionByName(asked.select(*keys, "slot").distinct(), allowMissingColumns=True)
             .dropna(subset=[*keys, "slot"])
             .groupBy(*keys, "slot").agg(F.first("within", ignorenulls=True).alias("within")))
    earlier = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.element_at("within", -1), ignorenulls=True).over(earlier)
    return every.select(*keys, "slot", F.filter(
        F.concat(F.array(carried), F.coalesce("within", F.array())), lambda c: c.isNotNull()).alias("changes"))


def value_at(changes: Column, at: Column) -> Column:
    """The value of the last change at or before epoch second ``at``; null if there is none."""
    return F.try_element_at(F.filter(changes, lambda c: c.since <= at), F.lit(-1)).getField("value")


def in_usd_and_thb(quotes: DataFrame, rates: DataFrame) -> DataFrame:
    """``quotes`` with ``price_usd`` and ``price_thb`` at the rates in force when they were made.

    ``rates`` has the units of each ``code`` (upper-case currency) for one dollar,
    ``since`` an epoch second. A price already in dollars or baht is copied. The
    price is null where a price, currency, time or needed rate is missing.
    """
    code = F.upper("currency")
    asked = quotes.select(code.alias("code"), slot(F.col("timestamp")).alias("slot")).distinct()
    own = changes_by_slot(rates, asked, ["code"])
    baht = changes_by_slot(rates.where("code = 'THB'"), asked.select(F.lit("THB").alias("code"), "slot"), ["code"])
    both = own.join(baht.select("slot", F.col("changes").alias("baht")), "slot", "left").select(
        "code", F.col("slot").alias("_slot"), "changes", "baht")
    found = quotes.join(both, (code == F.col("code")) & (slot(F.col("timestamp")) == F.col("_slot")), "left")
    at = F.col("timestamp")
    usd = F.when(code == "USD", F.col("price")).otherwise(F.col("price") / value_at(F.col("changes"), at))
    priced = found.withColumn("price_usd", usd)
    thb = F.when(code == "THB", F.col("price")).otherwise(F.col("price_usd") * value_at(F.col("baht"), at))
    return priced.select(*quotes.columns, "price_usd", thb.alias("price_thb"))
