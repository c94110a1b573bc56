"""Personal data: patterns propose spans, checksums confirm them, nearby words weigh them.

Every pattern starts where a run of its characters starts, so scanning stays
linear in the text's length, also on long runs of digits or letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone", "iban", "secret")
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()),
                              StructField("end", IntegerType()), StructField("score", DoubleType())]))

# Scores before context; a checksum makes chance matches rare.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9, "secret": 0.4}
# Words that make a kind more likely when they stand shortly before the span.
CONTEXT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "credit", "visa", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank"),
    "secret": ("token", "secret", "password", "api_key", "apikey", "api key"),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
# Spans of the added kinds count from this score on: a secret needs its context word.
MIN_SCORE = 0.6

EMAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+={0,2}+(?![A-Za-z0-9_/+=-])")


def luhn(digits: str) -> bool:
    """Whether a digit string ends in its right Luhn check digit."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(code: str) -> bool:
    """Whether an account code without blanks has its right ISO 7064 mod 97-10 checksum."""
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def _account(span: str) -> bool:
    code = span.replace(" ", "")
    return 15 <= len(code) <= 34 and mod97(code)


def _digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def _propose(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans by kind in the order of ``KINDS``, then start."""
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    for m in IP.finditer(text):
        if all(map(_small, m[0].split("."))):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", m.start(), m.end()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", m.start(), m.end()
    for m in IBAN.finditer(text):
        span = m[0]
        # Capitals that follow an account code look like its last groups.
        while " " in span and not _account(span):
            span = span.rpartition(" ")[0]
        if _account(span):
            yield "iban", m.start(), m.start() + len(span)
    for m in SECRET.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            yield "secret", m.start(), m.end()


def find_spans(text: str | None) -> list[dict]:
    """Personal data in one text, as code-point spans with a score.

    Emails, addresses, cards and phones always stay; their score tells how
    far the surroundings support them. Bank accounts and secrets are kept
    only from ``MIN_SCORE`` on. A null text has no spans.
    """
    out = []
    for kind, start, end in _propose(text or ""):
        before = text[max(0, start - CONTEXT_CHARS):start].lower()
        score = BASE_SCORE[kind] + CONTEXT_BONUS * any(w in before for w in CONTEXT[kind])
        if kind in ("iban", "secret") and score < MIN_SCORE:
            continue
        out.append({"kind": kind, "start": start, "end": end, "score": min(score, 1.0)})
    return out


def redact_text(text: str | None) -> str | None:
    """The text with each span, or group of overlapping spans, replaced by ``<KIND>``."""
    if text is None:
        return None
    parts, done = [], 0
    for s in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            parts += [text[done:s["start"]], f"<{s['kind'].upper()}>"]
        done = max(done, s["end"])
    return "".join(parts) + text[done:]


@F.pandas_udf(SPANS)
def pii_spans(texts: pd.Series) -> pd.Series:
    return texts.map(find_spans)


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    return texts.map(redact_text)


def find_pii(docs: DataFrame, text: str = "text", into: str = "pii") -> DataFrame:
    """Add the personal-data spans of each whole text as column ``into``, replacing one of that name.

    A null or empty text has none. Every row is searched by itself, so repeated
    rows get equal spans and an empty table stays empty.
    """
    return docs.withColumn(into, pii_spans(F.col(text)))


def redact_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in each text by its kind; null texts stay null, no row is dropped."""
    return docs.withColumn(text, redacted(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as one string: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
