"""Publishing jobs: manifest-driven exports and the hourly price alert rows.

The export manifest and the alert allow-list are small run-time control
lists (one row per requested export), not data; they are read at run time.
Each export is one distributed write of a stored mart, so no table passes
through the Spark driver.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quotecraft.functions.text import plain_number_text, unhash_color
from quotecraft.operators import quality
from quotecraft.operators.staging import STAGED_COLUMNS
from quotecraft.plans import marts
from quotecraft.plans.build import rebuild_with_profiles, run_checks, run_concurrently, transform_run
from quotecraft.plans.landing import fx_rates_mart
from quotecraft.plans.marts import CHANGE_MARTS, RUN_CLOCK
from quotecraft.plans.published import published_marts
from quotecraft.schemas import STAGED
from quotecraft.sources.sinks import export_csv, materialize, read_export
from quotecraft.sources.tables import new_run_dir, scan_table

log = logging.getLogger(__name__)

EXPORT_RESULT = StructType([
    StructField("table_name", StringType(), True),
    StructField("sheet_name", StringType(), True),
    StructField("status", StringType(), True),
    StructField("rows_exported", LongType(), True),
])

ALERT_ROW = StructType([StructField(n, StringType(), True) for n in
                       ("table_name", "series", "currency", "color", "price_text", "hour_text", "day_text")])

# Destination of the one-shot export of the combined price table.
UNION_DESTINATION = "bitcoin_and_gold_price"


def folder_name(sheet: str) -> str:
    """A destination's name as one folder: no name can reach another export or the parent."""
    return quote(sheet, safe=" ").replace(".", "%2E") or "%"


def export_tables(spark: SparkSession, manifest: DataFrame, tables: dict[str, DataFrame],
                  dest_root: str) -> DataFrame:
    """Copy each listed table to its named destination, replacing earlier content.

    One result row per distinct ``(table_name, sheet_name)`` entry. A name
    matches a table only exactly (case and spaces count); an entry without a
    destination, or whose write fails, is ``failed`` and does not stop the
    others.
    """
    entries = manifest.select("table_name", "sheet_name").distinct().collect()

    def export_one(name: str | None, sheet: str | None) -> tuple:
        df = tables.get(name)
        if df is None or sheet is None:
            return (name, sheet, "failed", None)
        try:
            export_csv(df, f"{dest_root}/{folder_name(sheet)}")
            return (name, sheet, "exported", df.count())
        except Exception:
            log.exception("export of %s to %r failed", name, sheet)
            return (name, sheet, "failed", None)

    # Destinations are written concurrently; entries sharing one are written in turn.
    by_sheet: dict[str | None, list[str | None]] = {}
    for e in entries:
        by_sheet.setdefault(e["sheet_name"], []).append(e["table_name"])

    def destination(sheet: str | None, names: list[str | None]):
        return lambda: [export_one(n, sheet) for n in sorted(names, key=lambda n: (n is None, n or ""))]

    steps = [destination(sheet, names) for sheet, names in by_sheet.items()]
    results = [r for group in run_concurrently(steps) for r in group] if steps else []
    return spark.createDataFrame(results, EXPORT_RESULT)


def export_published(spark: SparkSession, publish_root: str, manifest: DataFrame, dest_root: str,
                     others: dict[str, DataFrame] | None = None) -> DataFrame:
    """Export the marts of the last transform run that published, and ``others`` by name.

    A run publishes only when no error check fails; before the first one there
    is nothing fit to export and this raises.
    """
    tables = published_marts(spark, publish_root)
    if not tables:
        raise RuntimeError(f"no published marts under {publish_root}: the transform has not succeeded")
    return export_tables(spark, manifest, {**tables, **(others or {})}, dest_root)


def transform_and_export(spark: SparkSession, raw_gold: DataFrame, raw_coin: DataFrame, landed: DataFrame,
                         manifest: DataFrame, publish_root: str, dest_root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Run the transform and, only if it succeeds, export every table that the manifest lists.

    Besides the five marts that is ``fx_latest_rates``. A failed transform
    raises, and no destination is touched.
    """
    result = transform_run(spark, raw_gold, raw_coin, publish_root, as_of)
    if not result.passed:
        failed = [r.check_name for r in result.report.where("status = 'error'").collect()]
        raise RuntimeError(f"nothing exported, since the transform failed its checks: {', '.join(failed)}")
    rates = materialize(spark, fx_rates_mart(landed), "fx_latest_rates", "table", f"{publish_root}/{result.folder}")
    return export_published(spark, publish_root, manifest, dest_root, {"fx_latest_rates": rates})


def export_market_tables(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """Run the transform over a folder of tables and export what the run-time manifest lists."""
    run = new_run_dir(spark, "export")
    raw_gold, raw_coin, landed, manifest = (
        scan_table(spark, root, name) for name in ("raw_gold", "raw_coin", "landed_responses", "export_manifest"))
    return transform_and_export(spark, raw_gold, raw_coin, landed, manifest, f"{run}/published", f"{run}/sheets", as_of)


def export_union_table(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK) -> DataFrame:
    """The one-shot flow: check freshness, rebuild the marts, run the tests, export the union.

    Returns the exported combined table as read back from its destination.
    """
    raw_gold, raw_coin = scan_table(spark, root, "raw_gold"), scan_table(spark, root, "raw_coin")
    fresh = (quality.source_freshness(raw_coin, "bitcoin", "create_at_bi", as_of)
             .unionByName(quality.source_freshness(raw_gold, "gold", "create_at_bi", as_of)))
    known = spark.createDataFrame([tuple(r) for r in fresh.collect()], fresh.schema)
    run = new_run_dir(spark, "export-union")
    built, profiles = rebuild_with_profiles(spark, raw_gold, raw_coin, f"{run}/marts", as_of)
    run_checks(profiles, raw_gold, raw_coin, built["btc_and_gold_price"], built["btc_price_day_and_hr_change"],
               built["gold_price_day_and_hr_change"], as_of, freshness=known).collect()
    dest = f"{run}/sheets/{UNION_DESTINATION}"
    export_csv(built["btc_and_gold_price"].select(*STAGED_COLUMNS), dest)
    return read_export(spark, dest, STAGED)


def alerting_tables(manifest: DataFrame, allow_list: DataFrame, candidates: tuple[str, ...] = CHANGE_MARTS) -> DataFrame:
    """Distinct manifest tables that are on the allow-list and are change snapshots.

    Matching is exact. The result has at most ``len(candidates)`` rows.
    """
    listed = manifest.select("table_name").where(F.col("table_name").isin(list(candidates))).distinct()
    allowed = allow_list.select("table_name").where(F.col("table_name").isin(list(candidates))).distinct()
    return listed.join(allowed, "table_name", "left_semi")


def alert_rows(snapshot: DataFrame, table_name: str) -> DataFrame:
    """Report fields of a change snapshot: hour colour, price, hour and day change as text."""
    def pct(c: str) -> F.Column:
        return F.concat(plain_number_text(F.col(f"`{c}`").cast("double")), F.lit(" %"))
    return snapshot.select(
        F.lit(table_name).alias("table_name"),
        "series", "currency",
        unhash_color(F.col("hr_font_color")).alias("color"),
        F.concat(F.lit("$ "), plain_number_text(F.col("current_price")), F.lit(" USD")).alias("price_text"),
        pct("one-hr-change").alias("hour_text"),
        pct("one-day-change").alias("day_text"),
    )


def route_alerts(alerts: DataFrame, allowed: DataFrame) -> DataFrame:
    """Keep alert rows whose ``table_name`` column is allowed."""
    return alerts.join(allowed, "table_name", "left_semi")


def send_alerts(alerts: DataFrame, notifier: Callable[[Row], None]) -> None:
    """Hand each alert row to ``notifier`` on the executors; nothing is collected."""
    def deliver(rows):
        for r in rows:
            notifier(r)
    alerts.foreachPartition(deliver)


def log_alert(row: Row) -> None:
    """The notifier used when none is given: one log line per alert, on the executor."""
    log.info("%s", row.asDict())


def send_price_alerts(spark: SparkSession, root: str, as_of: datetime = RUN_CLOCK,
                      notifier: Callable[[Row], None] = log_alert) -> DataFrame:
    """Hand an alert row to ``notifier`` for every allowed change-snapshot mart at ``as_of``; returns the rows.

    An empty snapshot gives no rows and is not an error.
    """
    manifest = scan_table(spark, root, "export_manifest")
    allow = scan_table(spark, root, "alert_allow_list")
    # At most one name per snapshot mart, so the list is read here and only the
    # snapshots that may alert are computed.
    names = {r.table_name for r in alerting_tables(manifest, allow).collect()}
    raw_gold, raw_coin = scan_table(spark, root, "raw_gold"), scan_table(spark, root, "raw_coin")
    snaps = {
        "btc_price_day_and_hr_change": lambda: marts.btc_change_mart(marts.btc_price_hr_mart(raw_coin), as_of),
        "gold_price_day_and_hr_change": lambda: marts.gold_change_mart(marts.gold_price_hr_mart(raw_gold), as_of),
    }
    rows = [alert_rows(build(), name) for name, build in snaps.items() if name in names]
    if not rows:
        return spark.createDataFrame([], ALERT_ROW)
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    out = materialize(spark, out, "price_alerts", "table", new_run_dir(spark, "alerts"))
    send_alerts(out, notifier)
    return out
