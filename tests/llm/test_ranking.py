"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quotecraft.llm import ranking
from quotecraft.llm.ranking import rank_documents, terms

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def cut(text: str | None) -> list[str]:
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(text or "")]


def scored(docs, items, best=10):
    bags = [(i, Counter(cut(t))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item in {i for i, _ in items if i is not None}:
        asked = {w for i, t in items if i == item for w in cut(t)}
        rows = []
        for doc, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // n_terms if bag else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 8 * m))
                        for w in asked if w in bag)
            if score > 0:
                rows.append((-score, doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(rows)[:best])]
    return sorted(out)


def test_terms():
    for text in ["Ab-c_d e9é ÀÉ x\x7fy", "", "İstanbul ΣΑΣ 日本語。テスト", "a\x00b\x1cc", "Zz@[`{"]:
        assert [t.decode() for t in terms(text)] == cut(text)


@pytest.mark.parametrize(("cells", "pass_terms"), [(1 << 24, 20_000), (4000, 60)])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, cells, pass_terms):
    monkeypatch.setattr(ranking, "CELLS", cells)
    monkeypatch.setattr(ranking._passes, "__defaults__", (pass_terms,))
    rng = random.Random(3)
    words = [f"w{i}" for i in range(120)]
    text = lambda n: " ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(120)], k=n))
    docs = [(i * 7 % 1009, text(rng.randint(1, 60))) for i in range(600)]
    docs += [(2000 + i, "w90 w91 Same text, many times") for i in range(40)]
    docs += [(3000, None), (3001, ""), (3002, "..."), (None, "w90 w91"), (3003, "w5 " * 20000), docs[0]]
    items = [(i, text(12)) for i in range(25)] + [(30, "W90 w91"), (31, None), (32, "nowhere"), (33, "w1"), (33, "w2"), (None, "w3")]
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(7),
                         spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == scored(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in rank_documents(docs.union(docs.selectExpr("2", "'c'")), items).collect()] == [(1, 1, 1)]
