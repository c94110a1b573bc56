"""Repeated passages against a direct search for every string. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quotecraft.llm import passages
from quotecraft.llm.passages import LENGTH, phrases, remove_repeats


def direct(docs):
    """Removal by looking every string up in all smaller documents."""
    out, first = {}, {}
    for doc, text in docs:
        raw = (text or "").encode()
        for i in range(len(raw) - LENGTH + 1):
            s = raw[i:i + LENGTH]
            first[s] = min(first.get(s, doc), doc)
    for doc, text in docs:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - LENGTH + 1):
            if first[raw[i:i + LENGTH]] < doc:
                gone[i:i + LENGTH] = True
        kept = bytes(b for b, g in zip(raw, gone, strict=False) if not g)
        runs = int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if len(raw) else 0
        out[doc] = (len(raw), len(raw) - len(kept), runs, kept)
    return out


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "and", "née", "to", "a"]) if rng.random() < 0.6 else "".join(rng.choices("abcdeé", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (8, 12, 15, 30, 80)] + ["x" * 120, "ab" * 70]
    docs = []
    for doc in rng.sample(range(1000), 60):
        parts = [text(rng.randrange(30)) for _ in range(3)]
        docs.append((doc, (" " if doc % 2 else "").join(x for p in parts for x in (p, rng.choice(shared)))))
    docs += [(2000, docs[0][1]), (-5, docs[1][1]), (2001, None), (2002, ""), (2003, "y" * 49), (2004, "y" * 50), (2005, "y" * 50),
             (2006, docs[2][1] + docs[2][1])]
    return docs


@pytest.mark.parametrize("seed", [1, 2])
def test_same_bytes_as_a_direct_search(spark, seed):
    docs = made_up(seed)
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, data string").repartition(5)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table).collect()}
    assert got == direct(docs)
    if seed == 1:
        assert remove_repeats(table.limit(0)).count() == 0


def test_common_passage_after_many_different_beginnings(spark):
    rng = random.Random(5)
    passage = "all of these made-up documents carry this sentence, each after words of its own and before others"
    docs = [(doc, "".join(rng.choices("abcdef ", k=40)) + passage + "".join(rng.choices("abcdef ", k=40))) for doc in range(120)]
    docs.append((500, "only one task sees " + passage[10:75] + " cut short"))
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table).collect()}
    assert got == direct(docs)


def test_every_string_has_one_phrase_also_in_cut_documents(monkeypatch):
    rng = random.Random(3)
    data = bytes(rng.choices(b"ab ", k=2000))
    rows = phrases(np.frombuffer(data, np.uint8), np.array([700, 730, 2000]))
    starts = [i for a, b in zip(rows["first"], rows["last"], strict=True) for i in range(a, b + 1)]
    assert starts == [*range(651), *range(730, 1951)]
    monkeypatch.setattr(passages, "SEGMENT", 300)
    seen = []
    for raw, ends, _, shift in passages._segments(iter([(1, data), (2, b"short")])):
        rows = phrases(raw, ends)
        part = np.searchsorted(ends, rows["first"], "right")
        for a, b, s in zip(rows["first"], rows["last"], shift[part], strict=True):
            seen += range(a + s, b + s + 1)
    assert sorted(seen) == list(range(1951))
