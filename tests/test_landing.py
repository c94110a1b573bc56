"""Labelling, decoding, quarantine and ingest of landed responses, on made-up responses."""

from __future__ import annotations

from datetime import datetime, timezone

from quotecraft import schemas
from quotecraft.plans.landing import ingest, land_snapshots, read_fx_snapshots
from quotecraft.sources import landing

UTC = timezone.utc
T = datetime(2026, 1, 26, 10, 5, 13, 250000, tzinfo=UTC)

# Every body below is made up for the test; none comes from a real vendor.
GOLD_OK = ('{"timestamp":1769403900,"metal":"XAU","currency":"USD","exchange":"HUBX","symbol":"HUBX:XAUUSD",'
           '"price":5050,"ch":1.5,"extra":{"a":1}}')
ROWS = [
    (1, "coin", "/coin/price?fsym=BTC&tsyms=USD,THB", 200, '{"USD":101000,"THB":3.2e6}', T),
    (2, "coin", "/coin/price?fsym=AAQX&tsyms=USD,THB", 200, '{"usd":1,"thb":2}', T),
    (3, "coin", "/coin/price?fsym=BTC&tsyms=USD,THB", 304, '{"USD":1.5,"THB":"n/a"}', T),
    (4, "coin", "/coin/price?fsym=BTC&tsyms=USD,THB", 429, '{"error":"slow down"}', T),
    (5, "gold", "/metal/XAU/USD?venue=HUBX", 200, GOLD_OK, T),
    (6, "gold", "/metal/XAU/USD?venue=HUBX", 200, GOLD_OK[:60], T),
    (7, "gold", "/metal/XAU/USD?venue=HUBX", 200, '{"Price":1,"timestamp":1.5e9,"symbol":"X"}', T),
    (8, "gold", "/metal/XAU/USD?venue=HUBX", 403, '{"error":"Monthly API quota exceeded. Upgrade."}', T),
    (9, "gold", "/metal/XAU/USD?venue=HUBX", 403, '{"error":"Token revoked"}', T),
    (10, "gold", "/metal/XAU/USD?venue=HUBX", 500, "<html><body>Erreur interne ⚠</body></html>", T),
    (11, "gold", "/metal/XAU/USD?venue=HUBX", 200, "42", T),
    (12, "fx", "/fx/latest?base=EUR", 200, '{"timestamp":1769403600,"base":"EUR","rates":{"USD":1,"THB":36.5}}', T),
    (13, "fx", "/fx/latest?base=EUR", 200, '{"timestamp":1769403601,"base":"EUR","rates":{"USD":1.5}}', T),
    (14, "fx", "/fx/latest?base=USD", 200, '{"disclaimer":"x","base":"USD","rates":{"EUR":0.9}', T),
    (15, "gold", "/metal/XAU/USD?venue=HUBX", 403, '{"error":"monthly api quota exceeded"}', T),
    (16, "gold", "/metal/XAU/USD?venue=HUBX", 200, '{"symbol":123,"metal":{"a":"b"},"currency": "USD","price":1}', T),
]


def landed(spark):
    return spark.createDataFrame(ROWS, schemas.LANDED)


def test_outcomes(spark):
    got = {r.response_id: r.outcome for r in landing.classify_responses(landed(spark)).collect()}
    assert [got[i] for i in (1, 3, 4, 8, 9, 10, 15)] == ["ok", "ok", "error", "quota", "error", "error", "error"]


def test_quarantine_reasons(spark):
    got = {r.response_id: r.reason for r in landing.quarantined_responses(landed(spark)).collect()}
    assert got == {4: "error", 6: "malformed", 8: "quota", 9: "error", 10: "error", 11: "malformed",
                   14: "malformed", 15: "error"}


def test_decode_coin_is_case_sensitive(spark):
    got = {r.response_id: (r.fsym, r.USD, r.THB) for r in landing.decode_coin_quotes(landed(spark)).collect()}
    assert got == {1: ("BTC", 101000.0, 3.2e6), 2: ("AAQX", None, None), 3: ("BTC", 1.5, None)}


def test_decode_gold_nulls_only_bad_fields(spark):
    got = {r.response_id: r for r in landing.decode_gold_quotes(landed(spark)).collect()}
    assert set(got) == {5, 6, 7, 11, 16}
    assert (got[16].symbol, got[16].metal, got[16].currency, got[16].price) == (None, None, "USD", 1.0)
    assert (got[5].price, got[5].timestamp, got[5].symbol, got[5].ch, got[5].bid) == (5050.0, 1769403900, "HUBX:XAUUSD", 1.5, None)
    assert got[6].price is None and got[11].symbol is None
    assert (got[7].price, got[7].timestamp, got[7].symbol) == (None, None, "X")


def test_decode_fx_keeps_rates_as_doubles(spark):
    got = {r.response_id: r for r in landing.decode_fx_rates(landed(spark)).collect()}
    assert got[12].rates == {"USD": 1.0, "THB": 36.5} and got[12].n_rates == 2
    assert got[13].rates == {"USD": 1.5}
    assert got[14].rates is None and got[14].n_rates is None


def test_ingest_appends_without_dedup_and_stamps(spark, scratch_dir):
    df = landed(spark)
    ingest(df, "coin", f"{scratch_dir}/raw_coin", f"{scratch_dir}/q")
    ingest(df, "coin", f"{scratch_dir}/raw_coin", f"{scratch_dir}/q")
    rows = spark.read.schema(schemas.RAW_COIN).parquet(f"{scratch_dir}/raw_coin").collect()
    assert len(rows) == 6  # three loadable responses, appended twice
    assert {r.create_at_bi.astimezone(UTC) for r in rows} == {datetime(2026, 1, 26, 10, 5, 13, tzinfo=UTC)}
    ingest(df, "gold", f"{scratch_dir}/raw_gold", f"{scratch_dir}/qg")
    gold = spark.read.schema(schemas.RAW_GOLD).parquet(f"{scratch_dir}/raw_gold").collect()
    assert len(gold) == 3
    # Fetched 10:05:13: the scheduled run was 10:05, stamped with the interval start 09:05.
    assert {r.create_at_bi.astimezone(UTC) for r in gold} == {datetime(2026, 1, 26, 9, 5, tzinfo=UTC)}


def test_fx_snapshots_newest_response_wins_across_batches(spark, scratch_dir):
    target = f"{scratch_dir}/fx"
    df = landed(spark)
    first = landing.fx_snapshot_candidates(df.where("response_id = 13"))
    land_snapshots(spark, first, target)
    # A later batch carries an older response of the same key, plus a new key.
    later = df.where("response_id = 12").unionByName(
        spark.createDataFrame([(20, "fx", "/fx/latest?base=USD", 200, '{"timestamp":1,"base":"USD","rates":{"EUR":2}}',
                                datetime(2026, 1, 26, 11, 0, 0, tzinfo=UTC))], schemas.LANDED))
    land_snapshots(spark, landing.fx_snapshot_candidates(later), target)
    got = {(r.base, r.snapshot): r.rates for r in read_fx_snapshots(spark, target).collect()}
    assert got == {("EUR", "2026-01-26_10-05-13"): {"USD": 1.5}, ("USD", "2026-01-26_11-00-00"): {"EUR": 2.0}}


def test_load_stamps(spark):
    df = landed(spark).where("response_id = 1")
    row = landing.stamp_load_time(df, landing.scheduled_run_stamp(df.fetched_at)).first()
    assert row.create_at_bi.astimezone(UTC) == datetime(2026, 1, 26, 9, 5, tzinfo=UTC)
    now = landing.stamp_load_time(df).first().create_at_bi
    assert now.microsecond == 0
