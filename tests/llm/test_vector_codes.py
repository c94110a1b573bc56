"""Codes and codebooks against a search over all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quotecraft.llm.vector_codes import encode_vectors, nearest


def direct(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distance = ((points[:, None].astype(object) - entries[None].astype(object)) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


@pytest.mark.parametrize("spread", [1, 3, 5000, 1 << 29])
def test_search_from_the_mean_finds_the_nearest_entry(spread):
    rng = np.random.default_rng(spread)
    for width in (1, 4, 8):
        points, entries = (rng.integers(-spread, spread + 1, (n, width)) for n in (400, 16))
        entries[5] = entries[2]
        points[0] = entries[15]
        got, want = nearest(points, entries), direct(points, entries)
        assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def test_codes_equal_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    good = [(i, rng.normal(size=16).tolist(), i % 3 or None) for i in range(90, 10, -1)]
    good += [good[0], (200, [-1.0] * 16, None), (201, [0.0] * 16, 1), (202, [300000.0] + [0.0] * 15, 1)]
    odd = [(1, None, 1), (2, [], 1), (3, [math.nan] + [0.0] * 15, 1), (4, [None] + [0.0] * 15, 1), (5, [math.inf] * 16, 1),
           (300, [1.0] * 8, 1)]
    df = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, label int").repartition(5)
    codes, books = encode_vectors(df)
    kept = sorted(good, key=lambda r: r[0])
    x = np.floor(np.array([r[1] for r in kept]) * 4096).astype("int64").reshape(len(kept), 8, 2)
    want = x[:16].transpose(1, 0, 2).copy()
    for _ in range(6):
        for part in range(8):
            pick, _d = direct(x[:, part], want[part])
            for entry in set(pick.tolist()):
                want[part, entry] = x[pick == entry, part].sum(0) // (pick == entry).sum()
    assert (books == want).all()
    found = [direct(x[:, part], want[part]) for part in range(8)]
    rows = sorted((r[0], "".join(f"{p[i]:02x}" for p, _ in found), sum(int(d[i]) for _, d in found)) for i, r in enumerate(kept))
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == rows
    assert codes.columns == ["vec_id", "label", "code", "error"]


def test_small_and_empty_tables_and_clashing_columns(spark):
    three = spark.createDataFrame([(i, [float(i)] * 8, "old") for i in range(3)], "vec_id long, embedding array<float>, code string")
    codes, books = encode_vectors(three)
    assert books.shape == (8, 3, 1)
    assert sorted((r.vec_id, r.code, r.error) for r in codes.collect()) == [(i, f"{i:02x}" * 8, 0) for i in range(3)]
    codes, books = encode_vectors(three.limit(0))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        encode_vectors(three, parts=3)
