"""Near duplicates and benchmark passages against brute force. All texts are made up."""

from __future__ import annotations

import random
import time

import numpy as np

from corpus_pipeline import one_of_each_group
from quotecraft.llm import neardup
from quotecraft.llm.components import components
from quotecraft.llm.decontamination import contained_items
from quotecraft.llm.neardup import aligned, edit_distance, near_duplicates
from quotecraft.llm.storage import stored
from quotecraft.llm.words import sequences


def words(rng, n):
    return [f"{rng.choice('bcdfglmnprst')}{rng.choice('aeiou')}{rng.choice('bcdfglmnprst')}{rng.randrange(40)}" for _ in range(n)]


def edited(rng, text, edits):
    out = list(text)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at:at + rng.randrange(2)] = words(rng, rng.randrange(1, 3))
    return out


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_banded_alignment_decides_as_the_full_table():
    rng = random.Random(1)
    pairs = []
    for _ in range(400):
        a = [rng.randrange(50) for _ in range(rng.randrange(1, 60))]
        b = list(a)
        for _ in range(rng.randrange(0, 16)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randrange(3)] = [rng.randrange(50) for _ in range(rng.randrange(3))]
        pairs.append((np.array(a, "uint64"), np.array(b, "uint64")))
    want = [distance(a.tolist(), b.tolist()) <= 0.2 * max(len(a), len(b)) + 1e-9 for a, b in pairs]
    assert 100 < sum(want) < 350 and aligned(pairs).tolist() == want


def test_unlike_texts_of_the_same_words_are_told_apart_quickly():
    rng = random.Random(12)
    # Made-up texts that repeat one phrase: the same words nearly everywhere, in another order.
    texts = [np.array([rng.randrange(3) for _ in range(800)], "uint64") for _ in range(13)]
    pairs = [(a, b) for i, a in enumerate(texts) for b in texts[:i]]
    start = time.process_time()
    near = [bool(aligned([p])[0]) for p in pairs]
    assert time.process_time() - start < 1.5
    assert near == [edit_distance(*p) <= 160 for p in pairs]
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(90))] for _ in range(2))
        assert edit_distance(np.array(a, "uint64"), np.array(b, "uint64")) == distance(a, b)


def test_finished_components_are_not_worked_out_again(spark, monkeypatch):
    written = []
    monkeypatch.setattr("quotecraft.llm.components.stored", lambda df, label: (written.append(label), stored(df, label))[1])
    found = components(spark.createDataFrame([(i, i + 1) for i in range(6)], "a long, b long"))
    written.clear()
    again = components(found.toDF("a", "b"))
    assert len(written) == 1 and sorted(again.collect()) == sorted(found.collect()) == [(i, 0) for i in range(1, 7)]


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(500, 540)]
    root = {}
    for _ in range(600):
        for a, b in links:
            root[a] = root[b] = min(root.get(a, a), root.get(b, b))
    table = spark.createDataFrame([*links, (None, 1), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(table).collect()}
    assert got == {a: b for a, b in root.items() if a != b}
    assert components(table.limit(0)).count() == 0


def test_near_duplicates_of_groups_copies_and_odd_rows(spark):
    rng = random.Random(3)
    rows, want = [], {}
    passage = words(rng, 60)
    for group in range(30):
        text = words(rng, rng.choice([30, 200, 900])) + (passage if group % 3 else [])
        first = len(rows)
        for copy in range(1 + group % 5):
            other = edited(rng, text, len(text) // 100) if copy else text
            rows.append((len(rows), " ".join(other).upper() if copy == 2 else " ".join(other) + "."))
            want[len(rows) - 1] = first
    for odd in (None, "", "?!", "one", "One!", "one two"):
        rows.append((len(rows), odd))
        want[len(rows) - 1] = len(rows) - 1
    want[len(rows) - 2] = len(rows) - 3
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, id int")
    assert {r.doc_id: r.class_id for r in near_duplicates(docs).collect()} == want
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_that_share_a_template_with_many_others(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_DOCS", 50)
    rng = random.Random(8)
    template = words(rng, 150)
    texts = [template + words(rng, 54) for _ in range(150)]
    # The copies differ in one stretch of their own part.
    texts += [t[:150 + cut] + words(rng, 30) + t[180 + cut:] for t in texts[50:] for cut in [rng.randrange(24)]]
    runs, at = sequences([" ".join(t) for t in texts])
    parts = [runs[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a)]
    links = [p for p, near in zip(pairs, aligned([(parts[a], parts[b]) for a, b in pairs]), strict=True) if near]
    assert links == [(i + 100, i) for i in range(50, 150)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert got == {i: i - 100 if i >= 150 else i for i in range(250)}


def test_copies_with_a_few_changed_words_are_found(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):
        text = words(rng, 200)
        # Every fifth pair has 40% of its words changed and is no near copy.
        changed = rng.sample(range(200), 80 if i % 5 == 0 else 10)
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join("new" + str(rng.random())[2:8] if k in changed else w for k, w in enumerate(text)))]
    got = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[2 * i] == 2 * i for i in range(300))
    found = [got[2 * i + 1] == 2 * i for i in range(300)]
    assert not any(found[::5])
    assert sum(found) >= 0.95 * 240


def test_items_in_scripts_without_blanks(spark):
    # A made-up question and text.
    item, filler = "月亮为什么会发光", "今天我们去河边散步看到了很多鸟和鱼"
    docs = spark.createDataFrame([(1, filler + item + "？" + filler), (2, filler), (3, item[:4])], "doc_id long, text string")
    found = contained_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(1, 7, 1.0)]


def test_benchmark_items_inside_long_documents(spark):
    rng = random.Random(4)
    items = [(i, " ".join(words(rng, rng.randrange(12, 70)))) for i in range(60)] + [(90, None), (91, "too short"), (92, "")]
    docs = []
    for d in range(120):
        text = words(rng, rng.choice([0, 5, 300, 20_000]))
        for _, passage in rng.sample(items[:60], d % 3):
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage.split()
        docs.append((d, " ".join(text).title(), "clash"))
    # Cut passages: one keeps nearly all of its item, one keeps half.
    item = items[0][1].split()
    docs += [(200, " ".join(item[1:]), ""), (201, " ".join(item[:len(item) // 2]), ""), (202, None, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.containment for r in contained_items(table, bench).collect()}
    runs = lambda t: {tuple(w[i:i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)}
    own = {d: runs(t) for d, t, _ in docs}
    for i, passage in items[:60]:
        for d, text, _ in docs:
            share = len(runs(passage) & own[d]) / len(runs(passage))
            assert got.get((d, i), share) == share
            if (d, i) in got:
                assert share >= 0.8
            # An item that another passage splits may lie in no single window.
            if share == 1 or d == 200 and share >= 0.8:
                assert (d, i) in got
    assert (200, 0) in got and (201, 0) not in got
    assert contained_items(table.limit(0), bench).count() == contained_items(table, bench.limit(0)).count() == 0


def test_no_join_gathers_a_table_of_the_corpus_on_the_driver(spark, monkeypatch):
    plans = []

    def kept(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, label)

    monkeypatch.setattr(neardup, "stored", kept)
    monkeypatch.setattr("quotecraft.llm.components.stored", kept)
    rng = random.Random(9)
    text = words(rng, 60)
    docs = spark.createDataFrame([(i, " ".join(edited(rng, text, i % 3))) for i in range(12)], "doc_id long, text string")
    found = near_duplicates(docs)
    assert {r.class_id for r in found.collect()} == {0}
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) > 5 and not any("BroadcastHashJoin" in p for p in plans)
    kept_docs = one_of_each_group(spark, docs, "")
    assert "BroadcastHashJoin" not in kept_docs._jdf.queryExecution().executedPlan().toString()
