"""Response bodies of any shape, parsed once with the JSON type of every member kept.

A fixed schema turns a renamed or retyped member into a null without a word.
Here each member stays a ``VARIANT``, so its type can be reported, or checked
before its value is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecraft import schemas

# The JSON standard: no single quotes and no NaN.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Names of JSON types by the type of a VARIANT; numbers have several and are the rest.
VALUE_TYPES = {"STRING": "string", "VOID": "null", "BOOLEAN": "boolean", "OBJECT": "object", "ARRAY": "array"}
# Top-level members that the decoding of each feed reads.
MEMBERS_READ = {"gold": schemas.GOLD_QUOTE_COLUMNS, "coin": schemas.COIN_QUOTE.fieldNames(), "fx": schemas.FX_BODY.fieldNames()}


def members(body: Column) -> Column:
    """The members of a body as ``map<string, variant>``; null unless it is one complete JSON object.

    In brackets, text after the object would be a second element or an error,
    so one parse tells both whether the body is complete and what it holds.
    """
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,variant>>", STRICT)
    return F.get(F.transform(F.array(parsed), lambda all_: F.when(F.size(all_) == 1, F.get(all_, F.lit(0)))), F.lit(0))


def value_type(value: Column) -> Column:
    """``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    names = F.create_map(*[F.lit(x) for pair in VALUE_TYPES.items() for x in pair])
    return F.coalesce(F.element_at(names, F.substring_index(F.schema_of_variant(value), "<", 1)), F.lit("number"))


def field_report(landed: DataFrame, read: dict[str, list[str]] = MEMBERS_READ) -> DataFrame:
    """Which members the good responses of each feed carry, with which types, how often and when.

    One row per source, member name and type; ``loaded`` tells whether the feed's
    decoding reads that name. Every response also counts once under no name:
    that count, taken in the same aggregate, is ``feed_responses``.
    """
    good = landed.where("status < 400").select("source", "fetched_at", members(F.col("body")).alias("members")).where("members is not null")
    found = F.array_distinct(F.transform(
        F.map_entries("members"), lambda m: F.struct(m.key.alias("field"), value_type(m.value).alias("value_type"))))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("value_type")))
    counts = (good.select("source", "fetched_at", F.explode(F.concat(itself, found)).alias("m"))
              .groupBy("source", "m.field", "m.value_type")
              .agg(F.count("*").alias("responses"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen")))
    whole = F.max(F.when(F.col("field").isNull(), F.col("responses"))).over(Window.partitionBy("source"))
    loaded = F.lit(False)
    for source, names in read.items():
        loaded = loaded | ((F.col("source") == source) & F.col("field").isin(names))
    return counts.withColumn("feed_responses", whole).where("field is not null").select(
        "source", "field", "value_type", "responses", "feed_responses", "first_seen", "last_seen", loaded.alias("loaded"))


def fx_quotes(landed: DataFrame) -> DataFrame:
    """Every rate of the good exchange-rate responses, one row each: units of ``currency`` for one ``base``.

    A response needs a text ``base``, a whole-number ``timestamp`` and an object
    ``rates``; a member of ``rates`` that is not a number is left out by itself.
    """
    body = landed.where("source = 'fx' and status < 400").select(
        "response_id", "fetched_at", members(F.col("body")).alias("m"))
    own = lambda name, kind, type_: F.when(F.schema_of_variant(F.col("m")[name]) == kind, F.try_variant_get(F.col("m")[name], "$", type_))
    rates = F.map_filter(F.try_variant_get(F.col("m")["rates"], "$", "map<string,variant>"), lambda _, v: value_type(v) == "number")
    rows = body.select("response_id", "fetched_at", own("base", "STRING", "string").alias("base"),
                       own("timestamp", "BIGINT", "bigint").alias("timestamp"), F.explode(rates).alias("currency", "value"))
    rate = F.try_variant_get("value", "$", "double")
    return rows.where("base is not null and timestamp is not null").withColumn("rate", rate).drop("value").where(
        F.abs("rate") < float("inf"))


def newest_rates(quotes: DataFrame) -> DataFrame:
    """The rate of every base and currency with the latest quote time, then the greatest landing id.

    A currency that newer responses lack keeps its older rate. Two partial
    aggregates of fixed width: the last landing of each quote time, then the
    last quote time.
    """
    quotes = quotes.withColumn("loaded", F.unix_micros("fetched_at"))
    landings = quotes.groupBy("base", "currency", "timestamp").agg(
        F.max_by("rate", "response_id").alias("rate"), F.max_by("loaded", "response_id").alias("loaded"))
    return landings.groupBy("base", "currency").agg(
        F.max_by("rate", "timestamp").alias("rate"), F.max("timestamp").alias("timestamp"),
        F.max_by("loaded", "timestamp").alias("loaded"))
