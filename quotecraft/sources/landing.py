"""Landed HTTP responses: labelling, decoding and the raw-table ingest.

Every poll of a price vendor is stored as one landed row (status, body and
fetch time). These operators turn those rows into raw quote rows in a single
map-only pass: no shuffle, JSON decoded with a fixed schema on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, MapType, StringType, StructField, StructType, VariantType

from quotecraft import schemas
from quotecraft.functions.text import query_param
from quotecraft.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_micros, utc_key

# Text a vendor puts in a 403 body when the monthly request quota is used up.
QUOTA_TEXT = "Monthly API quota exceeded"
FX_HEAD = StructType([schemas.FX_BODY["timestamp"], schemas.FX_BODY["base"]])
FX_RATE_TEXTS = StructType([StructField("rates", MapType(StringType(), StringType()), True)])


def outcome(status: Column, body: Column) -> Column:
    """``ok`` below status 400, ``quota`` for a 403 carrying the quota text, else ``error``."""
    return (F.when(status < 400, F.lit("ok"))
             .when((status == 403) & F.contains(body, F.lit(QUOTA_TEXT)), F.lit("quota"))
             .otherwise(F.lit("error")))


def classify_responses(df: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Label every landed response ``ok``, ``quota`` or ``error``; rows are kept."""
    return df.withColumn("outcome", outcome(F.col(status), F.col(body)))


def is_json_object(body: Column) -> Column:
    """True when the body is one complete JSON object, whatever blanks surround it.

    Inside brackets, text after the object would be a second element or an
    error, so exactly one element means that nothing follows.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(alone & body.rlike(r"^\s*\{"), F.lit(False))


def json_object(body: Column) -> Column:
    """The body if it is one complete JSON object, else null."""
    return F.when(is_json_object(body), body)


def hold_reason(status: Column, body: Column) -> Column:
    """Why a response must not be loaded: ``quota``, ``error``, ``malformed``; null if it loads."""
    label = outcome(status, body)
    return (F.when(label == "quota", F.lit("quota"))
             .when(label == "error", F.lit("error"))
             .when(~is_json_object(body), F.lit("malformed")))


def quarantined_responses(landed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every landed response that must not be loaded, with the reason it was held back."""
    return (landed
            .select("response_id", "source", "status", *extra,
                    hold_reason(F.col("status"), F.col("body")).alias("reason"))
            .where(F.col("reason").isNotNull()))


def finite(number: Column) -> Column:
    """A double, null when it is not a number or infinite: JSON has neither."""
    return F.when(F.abs(number) < F.lit(float("inf")), number)


def parse(body: Column, schema: StructType) -> Column:
    """A body decoded with a fixed schema, its text members as ``VARIANT`` for ``member`` to check."""
    kinds = [StructField(f.name, VariantType() if isinstance(f.dataType, StringType) else f.dataType) for f in schema.fields]
    return F.from_json(body, StructType(kinds))


def member(parsed: Column, name: str, kind) -> Column:
    """Member ``name`` of a parsed body, null when its JSON value has the wrong kind.

    ``from_json`` already nulls numbers that do not fit; as text it would keep a
    number or an object as its JSON text, so only a JSON string counts there.
    """
    value = parsed.getField(name)
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return finite(value) if isinstance(kind, DoubleType) else value


def fx_rates(body: Column) -> Column:
    """The nested rate map of an exchange-rate body; a rate that is no number is null by itself."""
    texts = F.from_json(body, FX_RATE_TEXTS).getField("rates")
    return F.transform_values(texts, lambda _, rate: finite(rate.try_cast("double")))


def _gold_fields(body: Column) -> list[Column]:
    parsed = parse(body, schemas.GOLD_QUOTE)
    return [member(parsed, n, t).alias(n) for n, t in schemas.GOLD_QUOTE_FIELDS]


def _ok(landed: DataFrame, source: str) -> DataFrame:
    return landed.where((F.col("source") == source) & (F.col("status") < 400))


def _loadable(landed: DataFrame, source: str) -> DataFrame:
    return _ok(landed, source).where(is_json_object(F.col("body")))


def decode_coin_quotes(landed: DataFrame) -> DataFrame:
    """Each good coin response as ``response_id, fsym, USD, THB``.

    Member names are matched case-sensitively, so a body keyed ``usd`` gives a
    null ``USD``; numbers without a decimal point are read as doubles.
    """
    q = F.from_json(json_object(F.col("body")), schemas.COIN_QUOTE)
    return _ok(landed, "coin").select(
        "response_id",
        query_param(F.col("endpoint"), "fsym").alias("fsym"),
        finite(q.getField("USD")).alias("USD"),
        finite(q.getField("THB")).alias("THB"),
    )


def decode_gold_quotes(landed: DataFrame) -> DataFrame:
    """Each good gold response as one row of the 23 typed quote fields.

    A wrong-typed member nulls only its own column; a body that is not an
    object nulls them all.
    """
    return _ok(landed, "gold").select("response_id", *_gold_fields(json_object(F.col("body"))))


def decode_fx_rates(landed: DataFrame) -> DataFrame:
    """Each good exchange-rate response with its base, quote time and full rate map."""
    body = json_object(F.col("body"))
    q = parse(body, FX_HEAD)
    return _ok(landed, "fx").select(
        "response_id",
        q.getField("timestamp").alias("timestamp"),
        member(q, "base", StringType()).alias("base"),
        fx_rates(body).alias("rates"),
    ).withColumn("n_rates", F.when(F.col("rates").isNotNull(), F.size("rates")))


def load_stamp_second(fetched_at: Column) -> Column:
    """Load time of a coin or FX poll: the fetch time truncated to the second."""
    micros = F.unix_micros(fetched_at)
    return F.timestamp_micros(floor_micros(micros, MICROS_PER_SECOND))


def scheduled_run_stamp(fetched_at: Column, minute: int = 5) -> Column:
    """Logical run time of an hourly gold poll scheduled at ``minute`` past the hour.

    The latest instant at or before the fetch with that minute and second 0,
    minus one hour: a scheduler stamps a run with the start of the interval it
    covers, so 10:05:13 gives 09:05:00.
    """
    micros = F.unix_micros(fetched_at)
    slot = floor_micros(micros, MICROS_PER_HOUR) + F.lit(minute * 60 * MICROS_PER_SECOND)
    slot = F.when(slot > micros, slot - F.lit(MICROS_PER_HOUR)).otherwise(slot)
    return F.timestamp_micros(slot - F.lit(MICROS_PER_HOUR))


def stamp_load_time(df: DataFrame, at: Column | None = None, column: str = "create_at_bi") -> DataFrame:
    """Add the load stamp of a batch.

    ``at`` may be any instant column, such as a fetch time or a scheduled run
    time; without it the stamp is the current time truncated to the second.
    """
    stamp = at if at is not None else F.date_trunc("second", F.current_timestamp())
    return df.withColumn(column, stamp)


def raw_columns(source: str) -> list[Column]:
    """The raw-table columns of feed ``source`` (``coin`` or ``gold``), computed from a landed row.

    Coin rows are stamped with the fetch second, gold rows with the
    scheduled run's logical time.
    """
    body, fetched = F.col("body"), F.col("fetched_at")
    if source == "coin":
        q = F.from_json(body, schemas.COIN_QUOTE)
        return [query_param(F.col("endpoint"), "fsym").alias("fsym"), finite(q.getField("USD")).alias("USD"),
                finite(q.getField("THB")).alias("THB"), load_stamp_second(fetched).alias("create_at_bi")]
    if source == "gold":
        return [*_gold_fields(body), scheduled_run_stamp(fetched).alias("create_at_bi")]
    raise ValueError("source must be 'coin' or 'gold'")


def coin_raw_rows(landed: DataFrame) -> DataFrame:
    """Raw coin rows (``fsym, USD, THB, create_at_bi``) from loadable coin responses."""
    return _loadable(landed, "coin").select(*raw_columns("coin"))


def gold_raw_rows(landed: DataFrame) -> DataFrame:
    """Raw gold rows (23 quote fields and ``create_at_bi``) from loadable gold responses."""
    return _loadable(landed, "gold").select(*raw_columns("gold"))


def fx_snapshot_candidates(landed: DataFrame) -> DataFrame:
    """FX responses that can become snapshots, keyed by base and load second.

    The key is the fetch time in UTC written ``yyyy-MM-dd_HH-mm-ss``: no
    colons, so it is safe as a folder name on every file system.
    """
    q = parse(F.col("body"), FX_HEAD)
    second = load_stamp_second(F.col("fetched_at"))
    return (_loadable(landed, "fx")
            .select(
                "response_id",
                member(q, "base", StringType()).alias("base"),
                utc_key(second).alias("snapshot"),
                q.getField("timestamp").alias("timestamp"),
                fx_rates(F.col("body")).alias("rates"),
                second.alias("create_at_bi"))
            .where(F.col("base").isNotNull()))


def latest_per_snapshot(candidates: DataFrame) -> DataFrame:
    """One row per (base, snapshot); the greatest ``response_id`` wins, as a later write would.

    ``max_by`` is a partial aggregate, so a key landed many times is combined
    map-side before the shuffle.
    """
    winner = F.max_by(F.struct("timestamp", "rates", "create_at_bi"), F.col("response_id"))
    return (candidates.groupBy("base", "snapshot")
            .agg(F.max("response_id").alias("response_id"), winner.alias("w"))
            .select("base", "snapshot", "w.timestamp", "w.rates", "w.create_at_bi", "response_id"))
