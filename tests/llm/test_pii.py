"""Personal-data spans against a plain reading of the patterns. All persons, numbers and keys are made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotecraft.llm.pii import find_pii, find_spans, luhn, mod97, redact_pii, span_list

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def basic(text):
    return [(s["kind"], s["start"], s["end"]) for s in find_spans(text) if s["kind"] in PLAIN]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a@b.c", "@", ".", "-", " ", "+", "1", "25", "4111111111111111", "x", "_", "é",
                                 "1.2.3.4", "+1 (212) 555-0100", "(", ")", "0"]), max_size=25).map("".join))
def test_same_spans_as_the_plain_patterns(text):
    assert basic(text) == plain_spans(text)


def test_checksums_confirm_and_context_decides():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB83WEST12345698765432")
    assert [s["kind"] for s in find_spans("pay to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    key = "4d44c79e8bf7c55759c4958dd60ed83d2ef8"
    assert not find_spans(f"build {key} passed")
    assert [s["kind"] for s in find_spans(f'token = "{key}"')] == ["secret"]
    plain, near = find_spans("see 10.0.0.1"), find_spans("server 10.0.0.1")
    assert near[0]["score"] > plain[0]["score"]


def test_long_runs_are_scanned_in_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a@" * 100_000, "1.1" * 100_000, "+1" + " " * 300_000):
        find_spans(text)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "mail a.b@c.example.org", None), (3, "née +1 212 555 0100", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pii_text string")
    found = find_pii(docs).select("text", span_list(F.col("pii")).alias("s")).collect()
    assert {r.text: r.s for r in found} == {None: "", "": "", rows[2][1]: "email:5:22", rows[3][1]: "phone:4:19"}
    assert [r.text for r in redact_pii(docs).collect()] == [None, "", "mail <EMAIL>", "née <PHONE>"]
    assert redact_pii(docs.limit(0)).count() == 0


def test_long_and_padded_secrets_and_accounts_before_capitals():
    # All made up; the account code has a right checksum.
    for key in ("a1B2" * 75, "c2VjcmV0LWtleS0wMDE5Mzg0NzU2" + "==", "x9" * 5000 + "="):
        text = f"token = {key} end"
        assert [text[s["start"]:s["end"]] for s in find_spans(text)] == [key]
    for after in (" EUR", " EUR 5000 PAID", "", ", EUR"):
        text = f"account BE68 5390 0754 7034{after}"
        assert [(s["kind"], text[s["start"]:s["end"]]) for s in find_spans(text)] == [("iban", "BE68 5390 0754 7034")]
