"""Packing and chat formatting by exact round trips, languages by held-out accuracy. All texts are made up."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotecraft.llm.chat import (MARKERS, _conversations, assemble, escape, format_conversations, read_back, read_conversations,
                                 unescape)
from quotecraft.llm.jobs import document_languages
from quotecraft.llm.langid import Model, fit, identify, train
from quotecraft.llm.packing import pack
from quotecraft.llm.tokens import encode, vocabulary_path

VOCABULARY = vocabulary_path()


def plain_ids(text):
    reference = Tokenizer.from_file(os.path.join(os.path.dirname(VOCABULARY), "byte_bpe_50k.json"))
    return reference.encode(text or "", add_special_tokens=False).ids


def test_packing_round_trip(spark):
    texts = [None, "", "one", "it's <|endoftext|>  two\n\n three ", "née 中文 123 " * 40, "one", "x" * 5000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = pack(docs.repartition(3), length=64).orderBy("sequence_id", "offset").collect()
    assert all(r.length > 0 and r.length * 4 == len(r.ids) for r in rows)
    fill = {}
    for r in rows:
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert sorted(fill) == list(range(len(fill))) and all(fill[s] == 64 for s in list(fill)[:-1])
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == plain_ids(text) + [1]
        assert own[0].start == 0 and {r.doc_tokens for r in own} == {sum(r.length for r in own)}
    assert pack(docs.limit(0)).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*MARKERS, "<|endoftext|>", "\\", "a", " ", "\n", "### ", "é"]), max_size=12).map("".join))
def test_escaping_is_reversible_and_hides_markers(text):
    assert unescape(escape(text)) == text
    ids, mask = assemble([("user", text), ("assistant", text), ("tool", text)], VOCABULARY)
    turns, learned = read_back(ids, mask, VOCABULARY)
    assert [(t["role"], t["text"]) for t in turns] == [("user", text), ("assistant", text), ("tool", text)]
    assert learned == text


def test_long_runs_of_backslashes_take_linear_time():
    text = "\\" * 300_000 + "x" + "\\" * 300_000
    started = time.monotonic()
    assert unescape(escape(text)) == text and len(escape(text)) == 900_001
    assert time.monotonic() - started < 5


def test_conversations_of_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, None, None, None),
            (None, 3, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    read = {r.conv_id: r for r in read_conversations(format_conversations(table)).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [("user", "a"), ("assistant", "b"), ("assistant", "b")]
    assert read[1].loss_text == "bb" and read[1].formatted == "### User: a</turn>" + "### Assistant: b</turn>" * 2
    assert [(t.role, t.text) for t in read[2].turns] == [("", "")] and read[None].loss_text == ""
    assert format_conversations(table.limit(0)).count() == 0


def test_conversations_are_read_one_at_a_time():
    taken = []

    def batches():
        for at in range(0, 12, 3):
            taken.append(at)
            rows = [{"conv_id": i // 4, "role": "user", "text": str(i)} for i in range(at, at + 3)]
            yield pa.RecordBatch.from_pylist(rows)

    read = _conversations(batches())
    assert next(read) == (0, [("user", str(i)) for i in range(4)]) and taken == [0, 3]
    assert [c for c, _ in read] == [1, 2] and taken == [0, 3, 6, 9]


def test_languages_of_held_out_documents(spark, tables):
    root = os.path.join(tables, "sf0.01")
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, root).join(truth, "doc_id")
    held = found.where("held_out and lang is not null")
    assert held.where("lang_pred = lang").count() >= 0.97 * held.count()
    assert found.where("rejected").count() <= 0.01 * found.count()
    assert found.where("score < 0 or score > 1").count() == 0


def test_rare_languages_are_learned_from_large_tables(spark):
    rng = np.random.default_rng(7)
    words = {"en": "the and cat dog with house under water".split(), "de": "und der Hund Katze mit Haus unter Wasser".split(),
             "fi": "ja koira kissa talo kanssa alla vesi on".split()}
    say = lambda lang: " ".join(rng.choice(words[lang], 12))
    rows = [(say(lang), lang) for lang, n in (("en", 6000), ("de", 3000), ("fi", 4)) for _ in range(n)]
    model = fit(spark.createDataFrame(rows, "text string, lang string"), rows=300)
    assert model.languages == ["de", "en", "fi"]
    assert all(model.predict(say(lang))[0] == lang for lang in words for _ in range(50))


def test_languages_of_odd_rows(spark):
    model = train(["the cat and the dog", "der Hund und die Katze"] * 20, ["en", "de"] * 20)
    docs = spark.createDataFrame([(None,), ("",), ("123 !?",), ("the dog",), ("und die " * 300_000,)], "text string")
    got = [r.language.lang_pred for r in identify(docs, model).collect()]
    assert got == ["und", "und", "und", "en", "de"]
    assert isinstance(fit(docs.withColumn("lang", F.lit(None).cast("string"))), Model)
    assert train([], []).predict("the dog") == ("und", 0.0)
    assert encode(None, VOCABULARY).size == 0
