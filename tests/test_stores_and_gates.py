"""Stores merged in batches, streams stopped and restarted, recovery and comovement, against direct results."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from compare import spark_rows
from quotecraft import schemas
from quotecraft.operators.comovement import comovement, daily_returns
from quotecraft.plans.fx_days import merge_days, read_days, snapshot_index
from quotecraft.plans.recovery import recover_missing_hours
from quotecraft.sources.landing import fx_snapshot_candidates, latest_per_snapshot
from quotecraft.sources.tables import scan_table
from quotecraft.streaming.repeats import repeated_landings, stream_repeated_landings
from quotecraft.streaming.triggers import stream_transform_triggers

UTC = timezone.utc
EPOCH = datetime(2026, 1, 1, tzinfo=UTC)


def test_triggers_equal_one_walk_through_all_loads_whatever_the_stops(spark, scratch_dir):
    rng = random.Random(5)
    hours = sorted(rng.choices(range(60), k=90))
    loads = [(rng.choice(["bitcoin", "gold", "gold", "fx"]), EPOCH + timedelta(hours=h)) for h in hours]
    loads += [loads[3], (None, EPOCH), ("gold", None)]
    want, pending = [], {"bitcoin": set(), "gold": set()}
    for at in sorted({t for _, t in loads if t}):
        for feed, t in loads:
            if t == at and feed in pending:
                pending[feed].add(t)
        if all(pending.values()):
            want.append((len(want) + 1, at, len(pending["bitcoin"]), len(pending["gold"])))
            pending = {"bitcoin": set(), "gold": set()}
    schema = "feed string, loaded_at timestamp"
    for low, high in ((-1, 11), (11, 12), (12, 40), (40, 99)):
        part = [x for x in loads if (0 if x[1] is None else (x[1] - EPOCH) // timedelta(hours=1)) in range(low + 1, high + 1)]
        spark.createDataFrame(part, schema).write.mode("append").parquet(f"{scratch_dir}/loads")
        for _ in range(2):  # the second start finds nothing new
            stream = spark.readStream.schema(schema).parquet(f"{scratch_dir}/loads")
            stream_transform_triggers(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/out").orderBy("run_number").collect()]
    assert [(n, t.astimezone(UTC), b, g) for n, t, b, g in got] == want and len(want) > 5


def test_copies_in_different_batches_are_one_set(spark, scratch_dir):
    # Made-up responses; the last column of a row tells which batch brings it.
    at = lambda h: EPOCH + timedelta(hours=h)
    rows = [(5, "coin", "/a", 200, "x", at(1), 0), (3, "coin", "/a", 200, "x", at(1), 2), (9, "coin", "/a", 200, "x", at(1), 1),
            (1, "coin", "/a", 200, "x ", at(1), 1), (2, "coin", "/a", 200, "X", at(1), 0), (7, "fx", "/b", 500, "", at(30), 1),
            (8, "fx", "/b", 500, "", at(30), 1), (6, "fx", "/b", 500, "", at(31), 2)]
    for batch in range(3):
        spark.createDataFrame([r[:6] for r in rows if r[6] == batch], schemas.LANDED).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema(schemas.LANDED).parquet(f"{scratch_dir}/in")
        stream_repeated_landings(stream, f"{scratch_dir}/store", f"{scratch_dir}/ck").awaitTermination()
    got = {(r.response_id, r.source, r.landings) for r in repeated_landings(spark, f"{scratch_dir}/store").collect()}
    assert got == {(3, "coin", 3), (7, "fx", 2)}
    assert spark.read.parquet(f"{scratch_dir}/store/landed").count() == len(rows)


def test_snapshots_merged_in_batches_open_only_their_days(spark, tables, scratch_dir):
    landed = scan_table(spark, os.path.join(tables, "odd"), "landed_responses")
    candidates = fx_snapshot_candidates(landed)
    want = latest_per_snapshot(candidates)
    store = f"{scratch_dir}/fx"
    assert snapshot_index(spark, store).count() == 0
    half = F.pmod("response_id", F.lit(2))
    merge_days(spark, candidates.where(half == 0), store)
    merge_days(spark, candidates.where(half == 1), store)
    assert spark_rows(read_days(spark, store).select(*want.columns)) == spark_rows(want)
    before = {r.day: r.folder for r in snapshot_index(spark, store).collect()}
    day = min(before)
    again = candidates.where(F.substring("snapshot", 1, 10) == str(day))
    merge_days(spark, again, store)
    merge_days(spark, again.limit(0), store)
    after = {r.day: r.folder for r in snapshot_index(spark, store).collect()}
    assert {d for d in before if before[d] != after[d]} == {day} and len(after) == len(before)
    one = read_days(spark, store, [day])
    assert {f.split("day=")[1][:10] for f in one.inputFiles()} == {str(day)}
    assert spark_rows(read_days(spark, store).select(*want.columns)) == spark_rows(want)
    assert read_days(spark, store, [date(1999, 1, 1)]).count() == read_days(spark, store, []).count() == 0


def test_recovery_appends_missing_hours_once(spark, scratch_dir):
    # Made-up responses: 10:00 is stored without a price, 11:00 with one, 12:00 not at all.
    at = lambda h: datetime(2026, 1, 1, h, 20, tzinfo=UTC)
    coin = [(h, "coin", "/coin/price?fsym=BTC", 200, f'{{"USD":{h}.5,"THB":1}}', at(h)) for h in (10, 11, 12, 12)]
    gold = [(20, "gold", "/g", 200, f'{{"symbol":"S","price":7,"timestamp":{int(at(10).timestamp())}}}', at(10)),
            (21, "gold", "/g", 200, '{"symbol":"S","price":8}', at(10)), (22, "coin", "/coin/price?fsym=BTC", 200, '{"usd":1}', at(13))]
    landed = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(coin + gold)], schemas.LANDED)
    raw_gold, raw_coin = f"{scratch_dir}/g", f"{scratch_dir}/c"
    spark.createDataFrame([], schemas.RAW_GOLD).write.parquet(raw_gold)
    spark.createDataFrame([("BTC", None, 1.0, at(10)), ("BTC", 3.0, 1.0, at(11))], schemas.RAW_COIN).write.parquet(raw_coin)
    found = recover_missing_hours(spark, landed, raw_gold, raw_coin).collect()
    got = {(r.type, r.series, r.currency, r.rounded_timestamp.hour, r.price, r.quotes) for r in found}
    assert got == {("btc", "BTC", "USD", 17, 10.5, 1), ("btc", "BTC", "USD", 19, 12.5, 2), ("gold", "S", None, 17, 7.0, 1)}
    assert sorted((r.USD or 0) for r in spark.read.parquet(raw_coin).collect()) == [0, 3.0, 10.5, 12.5, 12.5]
    assert recover_missing_hours(spark, landed, raw_gold, raw_coin).count() == 0
    assert (spark.read.parquet(raw_gold).count(), spark.read.parquet(raw_coin).count()) == (1, 5)


def test_comovement_of_a_series_with_itself_its_multiple_and_a_flat_one(spark):
    closes = [100.0, 110.0, 99.0, 99.0, None, 120.0, 90.0, 0.0, 5.0]
    days = [date(2026, 1, 1) + timedelta(days=i) for i in range(len(closes))]
    rows = [("btc", s, "USD", "u", d, c and c * k) for s, k in (("a", 1.0), ("b", 8.0)) for d, c in zip(days, closes, strict=True)]
    rows += [("btc", "flat", "USD", "u", d, 2.0) for d in days] + [("btc", "short", "USD", "u", d, 2.0) for d in days[:3]]
    rows = [r for r in rows if r[5] is not None]
    returns = daily_returns(spark.createDataFrame(rows, "type string, series string, currency string, unit string, day date, close_price double"))
    marks = returns.where("series = 'a'").select(F.lit("a").alias("benchmark"), "day", F.col("change").alias("follows"))
    got = {r.series: (r.days, r.correlation and round(r.correlation, 12)) for r in comovement(returns, marks).collect()}
    assert got == {"a": (4, 1.0), "b": (4, 1.0), "flat": (4, None)}
