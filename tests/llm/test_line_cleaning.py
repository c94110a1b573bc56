"""Line-first cleaning against a direct count, and what its rules remove."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from quotecraft.llm.line_cleaning import clean_lines

PROSE = "The river rose in the night and by morning it had reached the lower gardens of the town. "
LONG = PROSE + "Nobody there could remember such a flood, though the oldest of them had seen many a wet spring in that valley, and boats were tied to the doors."

END = "Only when the rain had stopped did the people go home to count what was left."


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


TEXTS = [
    None, "", " \n\t\x0b\f\r ", "one", "one two", "a b c", "a b c a b c", "a b a b a b a", "x\n\nx\n x\nx", "    a|b <c> 5%",
    "a  b\tc\r\na b c\x0bd", "日本語の文 日本語の文 日本語の文 日本語の文", "𝔘𝔫𝔦 é ẞ", "w " * 3000, LONG, "\x00 \x1f z",
]


def test_counts_equal_a_direct_count(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 2)], "doc_id long, text string")
    got = {r.doc_id: r.cleaning for r in clean_lines(docs).collect()}
    assert len(got) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS * 2):
        c = got[i]
        assert (c.n_words, c.word_chars, c.n_symbols, c.n_dup_lines, c.n_repeat_words) == counts(text), repr(text)
        assert c.base_failed == (c.n_words < 50 or 2 * c.n_repeat_words > c.n_words)


# Lines made up for the test.
@pytest.mark.parametrize("line", [
    "Home | Prices | News | About us | Contact | Help | Imprint | Archive",
    "win*** big### now$$$ and%%% get&&& more*** of### it$$$",
    "BUY!! NOW!! AND!! SAVE!! MORE!! THAN!! EVER!!",
    "All rights reserved by the owners of this page, whoever they may be.",
    "Next page",
])
def test_failing_lines_go_and_the_text_stays(spark, line):
    row = clean_lines(spark.createDataFrame([(1, f"{LONG}\n{line}\n\n{END}")], "doc_id long, text string")).first()
    assert row.cleaning.clean_text == f"{LONG}\n\n{END}"
    assert row.cleaning.kept and 0 < row.cleaning.lost < 0.5


def test_a_document_that_loses_most_of_its_text_goes(spark):
    menu = " | ".join(f"entry{i}" for i in range(80))
    row = clean_lines(spark.createDataFrame([(1, f"{PROSE}\n{menu}")], "doc_id long, text string")).first()
    assert not row.cleaning.base_failed and not row.cleaning.kept and row.cleaning.lost > 0.5
    assert clean_lines(spark.createDataFrame([(1, f"{PROSE}\n{menu}")], "doc_id long, text string"), max_lost=1).first().cleaning.kept


def test_clashing_columns_empty_tables_and_the_plan(spark):
    docs = spark.createDataFrame([(1, LONG, "old", "a.b")], "doc_id long, text string, cleaning string, `x.y` string")
    out = clean_lines(docs)
    assert out.columns == ["doc_id", "text", "x.y", "cleaning"] and out.first()["x.y"] == "a.b"
    assert clean_lines(docs.limit(0)).count() == 0
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
