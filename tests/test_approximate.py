"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import duckdb
import pytest

from quotecraft.plans import monitoring

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_latency_quantiles_within_rank_window(spark, tables, folder):
    root = os.path.join(tables, folder)
    got = {r.metal: r for r in monitoring.load_latency_quantiles(spark, root).collect()}
    con = duckdb.connect()
    delays = con.execute(f"""
        SELECT metal, CAST(trunc((epoch_us(create_at_bi) - "timestamp" * 1000000) / 1000000.0) AS BIGINT) AS d
        FROM read_parquet('{root}/raw_gold.parquet')
        WHERE metal IS NOT NULL AND "timestamp" IS NOT NULL ORDER BY metal, d""").fetchall()
    by_metal: dict[str, list[int]] = {}
    for metal, d in delays:
        by_metal.setdefault(metal, []).append(d)
    assert set(got) == set(by_metal)
    for metal, values in by_metal.items():
        n = len(values)
        assert got[metal].rows == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = max(int(q * n - 0.01 * n) - 1, 0)
            hi = min(int(q * n + 0.01 * n) + 1, n - 1)
            assert values[lo] <= got[metal][col] <= values[hi], (metal, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_active_series_close_to_exact(spark, tables, folder):
    root = os.path.join(tables, folder)
    got = {(r.type, r.day): (r.quotes, r.approx_series)
           for r in monitoring.approx_active_series_daily(spark, root).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    exact = con.execute(f"""
        SELECT type, day, count(*) AS quotes, count(DISTINCT series) AS n FROM (
            SELECT 'gold' AS type, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, symbol AS series
            FROM read_parquet('{root}/raw_gold.parquet') WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
            UNION ALL
            SELECT 'btc', CAST(make_timestamp(epoch_us(create_at_bi)) AS DATE), fsym
            FROM read_parquet('{root}/raw_coin.parquet')) s
        GROUP BY type, day""").fetchall()
    assert len(got) == len(exact)
    for type_, day, quotes, n in exact:
        q, approx = got[(type_, day)]
        assert q == quotes
        assert abs(approx - n) <= (1 if n < 20 else 0.05 * n)
