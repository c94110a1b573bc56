"""Repeated passages: remove every byte of a string that an earlier document holds too.

A rolling hash triggers phrase boundaries at local minima, so each string of
``LENGTH`` bytes has exactly one trigger and equal strings have the same one,
wherever they stand. All strings of a trigger form its phrase. Equal phrases
are settled at once by the dictionary of phrases, which keeps the smallest
document of each; only phrases that share a trigger without being equal, as at
the edges of a repeated passage, are compared string by string.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from quotecraft.llm.storage import stored

LENGTH = 50
# Long enough that unrelated texts seldom share one, however many there are.
TRIGGER = 32
WINDOW = LENGTH - TRIGGER + 1
SEGMENT = 1 << 20
# Phrases that a task compares among themselves before it sends them on.
GROUP_ROWS = 1 << 19
# Look-ups are dealt over this many times the usual partitions, since rows take more memory unpacked.
SPREAD = 2
# A trigger with more different phrases than this in one task is looked at string by string.
CROWDED = 8
# Stands for the length of a phrase that only marks its trigger as open; real ones are shorter.
MARK = 255
PLACES = np.uint64((1 << 23) - 1)
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype="uint64") | np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse for the longest stretch that is hashed at once."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(SEGMENT + LENGTH, x, "uint64"))) for x in (FACTOR, INVERSE))


class Hashes:
    """Hashes of any stretch of a byte string, from prefix sums."""

    def __init__(self, raw: np.ndarray):
        power, self.back = _powers()
        self.sums = np.append(np.uint64(0), np.cumsum(VALUES[raw] * power[:len(raw)]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.back[start]
        h = (h ^ h >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return h ^ h >> np.uint64(29)


def phrases(raw: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Phrases of documents laid end to end, each ending at one of ``ends``.

    ``first`` and ``last`` are where the phrase's first and last string start.
    """
    n = len(raw) - LENGTH + 1
    if n <= 0:
        return pd.DataFrame({c: np.zeros(0, "int64") for c in ("trigger", "phrase", "first", "last")})
    hashes, at = Hashes(raw), np.arange(len(raw) - TRIGGER + 1)
    least = hashes.of(at, at + TRIGGER) & ~PLACES | at.astype("uint64")
    width = 1
    while 2 * width <= WINDOW:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[WINDOW - width:][:n])
    start = np.arange(n)
    start = start[start + LENGTH <= ends[np.searchsorted(ends, start, "right")]]
    place = (least[start] & PLACES).astype("int64")
    new = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1))) if len(start) else start
    first, last = start[new], start[np.append(new[1:], len(start)) - 1] if len(start) else start
    return pd.DataFrame({"trigger": hashes.of(place[new], place[new] + TRIGGER).view("int64"),
                         "phrase": hashes.of(first, last + LENGTH).view("int64"), "first": first, "last": last})


PHRASE, STRING = ["trigger", "phrase"], ["phrase"]


def _settled(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    """Which rows have the keys of a document with a smaller id."""
    return (rows["doc"] > rows.groupby(keys, sort=False)["doc"].transform("min")).to_numpy()


def _segments(texts: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents joined into stretches of about ``SEGMENT`` bytes; a longer one is cut with an overlap."""
    parts: list[tuple[int, int, bytes]] = []
    held = 0
    for doc, data in texts:
        for offset in range(0, max(1, len(data) - LENGTH + 1), SEGMENT - LENGTH + 1):
            piece = data[offset:offset + SEGMENT]
            if held and held + len(piece) > SEGMENT:
                yield _joined(parts)
                parts, held = [], 0
            parts.append((doc, offset, piece))
            held += len(piece)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    ends = np.cumsum([len(p) for _, _, p in parts])
    shift = np.array([o for _, o, _ in parts]) - np.append(0, ends[:-1])
    return np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), ends, np.array([d for d, _, _ in parts]), shift


# Half a trigger's hash is enough inside a shard: triggers taken for the same only cause a closer look.
COLUMNS = {"trigger": "<i4", "phrase": "<i8", "doc": "<i8", "first": "<i4", "span": "u1"}


def _packed(rows: pd.DataFrame) -> bytes:
    """Columns one after the other and each byte by byte, documents as steps, so that shuffles compress them."""
    steps = np.diff(rows["doc"].to_numpy("<i8"), prepend=0)
    cols = {"trigger": rows["trigger"].to_numpy() >> 32, "phrase": rows["phrase"], "doc": steps, "first": rows["first"],
            "span": rows["last"] - rows["first"]}
    return b"".join(np.asarray(cols[c]).astype(t).view("u1").reshape(len(rows), -1).T.tobytes() for c, t in COLUMNS.items())


def _unpacked(data: bytes) -> pd.DataFrame:
    n, at, out = len(data) // sum(np.dtype(t).itemsize for t in COLUMNS.values()), 0, {}
    for c, t in COLUMNS.items():
        size = np.dtype(t).itemsize
        out[c] = np.frombuffer(data, "u1", n * size, at).reshape(size, n).T.copy().view(t).ravel()
        at += n * size
    out["doc"], out["first"] = np.cumsum(out["doc"]), out["first"].astype("int64")
    out["last"] = out["first"] + out.pop("span")
    return pd.DataFrame(out)


SPANS = StructType([StructField("doc", LongType()), StructField("first", IntegerType()), StructField("last", IntegerType()),
                    StructField("open", BooleanType())])


def _span_rows(rows: pd.DataFrame, open_: bool) -> pd.DataFrame:
    return rows[["doc", "first", "last"]].assign(open=open_)


def _unlike(rows: pd.DataFrame) -> np.ndarray:
    """Which phrases share their trigger with a different one of another document."""
    same = rows.groupby("trigger", sort=False)
    return np.logical_and.reduce([same[c].transform("min") != same[c].transform("max") for c in ("phrase", "doc")])


def _sharded(rows: pd.DataFrame, keys: np.ndarray, shards: int, settled: np.ndarray, open_: np.ndarray) -> pd.DataFrame:
    """Phrases by shard of their key; those that need no look-up lie below zero if repeated and from ``shards`` on if open."""
    shard = keys % shards
    shard[settled] -= shards
    shard[open_] += shards
    order = np.argsort(shard, kind="stable")
    cuts = np.append(np.flatnonzero(np.diff(shard[order], prepend=-shards - 1)), len(order))
    return pd.DataFrame([(int(shard[order[a]]), _packed(rows.iloc[order[a:b]])) for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                        columns=["shard", "phrases"])


def _groups(found: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring tables joined until they have ``GROUP_ROWS`` rows."""
    held: list[pd.DataFrame] = []
    size = 0
    for rows in found:
        held.append(rows)
        size += len(rows)
        if size >= GROUP_ROWS:
            yield pd.concat(held, ignore_index=True)
            held, size = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


SHARDS = StructType([StructField("shard", IntegerType()), StructField("phrases", BinaryType())])


def _parse(docs: DataFrame, shards: int) -> DataFrame:
    """Phrases of all documents by shard of their trigger.

    A phrase that a task meets in several documents is sent once, for the
    smallest; the others are known to be repeated. A trigger with many
    different phrases, as where a common passage begins, is known to be open:
    one mark tells the other tasks, so no trigger gathers all its phrases.
    """

    def found(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        texts = ((d, (t or "").encode("utf-8", "replace")) for d, t in zip(batch["doc"], batch["text"], strict=True))
        for raw, ends, docs_, shift in _segments(texts):
            rows = phrases(raw, ends)
            part = np.searchsorted(ends, rows["first"], "right")
            yield rows.assign(doc=docs_[part], first=rows["first"] + shift[part], last=rows["last"] + shift[part])

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _groups(found(batch)):
                settled = _settled(rows, PHRASE)
                new = rows[~settled]
                crowded = new[(new.groupby("trigger")["doc"].transform("size") > CROWDED).to_numpy()]
                crowded = crowded[_unlike(crowded)]
                marks = crowded.drop_duplicates("trigger")
                open_ = np.zeros(len(rows) + len(marks), bool)
                open_[crowded.index] = True
                rows = pd.concat([rows, marks.assign(last=marks["first"] + MARK)], ignore_index=True)
                yield _sharded(rows, rows["trigger"].to_numpy(), shards, np.append(settled, np.zeros(len(marks), bool)), open_)

    return docs.mapInPandas(parse, SHARDS)


def _look_up(parsed: DataFrame, shards: int, keys: list[str]) -> DataFrame:
    """Repeated phrases or strings, and as open the phrases that need a closer look."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, list[bytes]] = {}
        for batch in batches:
            for shard, data in zip(batch["shard"], batch["phrases"], strict=True):
                if 0 <= shard < shards:
                    held.setdefault(shard, []).append(data)
                else:
                    yield _span_rows(_unpacked(data), shard >= shards)
        for shard in list(held):
            rows = pd.concat(map(_unpacked, held.pop(shard)), ignore_index=True)
            mark = (rows["last"] - rows["first"] == MARK).to_numpy()
            marked, rows = rows.loc[mark, "trigger"].unique(), rows[~mark]
            again = _settled(rows, keys)
            yield _span_rows(rows[again], False)
            if keys == PHRASE:
                rows = rows[~again]
                yield _span_rows(rows[_unlike(rows) | rows["trigger"].isin(marked)], True)

    return parsed.repartitionById(shards, "shard").mapInPandas(look_up, SPANS)


def _compressed(docs: DataFrame) -> DataFrame:
    """Texts as compressed bytes: they cross the network twice."""

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "data": [zlib.compress((t or "").encode("utf-8", "replace"), 1) for t in batch["text"]]})

    return docs.mapInPandas(compress, StructType([StructField("doc", LongType()), StructField("data", BinaryType())]))


def _compare(open_: DataFrame, docs: DataFrame, shards: int) -> DataFrame:
    """Strings of the open phrases that a document with a smaller id holds as well.

    Each string is a phrase of its own here, without a trigger, so that the
    strings around a common passage spread over all tasks.
    """
    wanted = open_.groupBy("doc").agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))

    def strings(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        texts = list(map(zlib.decompress, batch["data"]))
        begin = np.cumsum([0, *map(len, texts)])[:-1]
        base = np.repeat(begin, batch["firsts"].map(len))
        firsts, lasts = (np.concatenate(batch[c].tolist()) + base for c in ("firsts", "lasts"))
        sizes = lasts - firsts + 1
        at = np.sort(np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum())))
        raw, docs_ = np.frombuffer(b"".join(texts), np.uint8), batch["doc"].to_numpy()
        for start in range(0, len(raw), SEGMENT):
            here = at[slice(*np.searchsorted(at, (start, start + SEGMENT)))]
            text = np.searchsorted(begin, here, "right") - 1
            first = here - begin[text]
            hashed = Hashes(raw[start:start + SEGMENT + LENGTH]).of(here - start, here - start + LENGTH)
            yield pd.DataFrame({"trigger": 0, "phrase": hashed.view("int64"), "doc": docs_[text], "first": first, "last": first})

    def quote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = batch["data"].map(len).cumsum() // SEGMENT
            for rows in _groups(x for _, some in batch.groupby(step) for x in strings(some)):
                yield _sharded(rows, rows["phrase"].to_numpy(), shards, _settled(rows, STRING), np.zeros(len(rows), bool))

    quotes = wanted.hint("merge").join(docs, "doc").select("doc", "data", "firsts", "lasts").mapInPandas(quote, SHARDS)
    return _look_up(quotes, shards, STRING)


CLEANED = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()),
                      StructField("kept", BinaryType())])


def without_spans(raw: bytes, firsts: np.ndarray, lasts: np.ndarray) -> tuple[int, int, int, bytes]:
    """Size, removed bytes, removed runs and what is left after removing the strings that start in the spans."""
    order = np.argsort(firsts, kind="stable")
    parts, at, runs = [], 0, 0
    for first, last in zip(firsts[order].tolist(), lasts[order].tolist(), strict=True):
        if first > at or not runs:
            parts.append(raw[at:first])
            runs += 1
        at = max(at, last + LENGTH)
    kept = b"".join(parts) + raw[at:]
    return len(raw), len(raw) - len(kept), runs, kept


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per row of ``docs``.

    A byte goes if it lies in a string of 50 bytes that also starts in a
    document with a smaller id; strings are judged on the input and never
    cross documents. ``kept`` are the remaining bytes, which may cut a longer
    character. Null texts are empty. Ids are unique whole numbers; an empty
    table gives no rows.
    """
    session = docs.sparkSession
    shards = SPREAD * int(session.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    spans = stored(_look_up(_parse(rows, shards), shards, PHRASE), "phrases")
    texts = _compressed(rows)
    compared = stored(_compare(spans.where("open"), texts, shards), "strings")
    repeated = (spans.where("not open").unionAll(compared).groupBy("doc")
                .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")))

    @F.pandas_udf(CLEANED)
    def clean(data: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        none = np.zeros(0, "int64")
        return pd.DataFrame([without_spans(zlib.decompress(d), none if a is None else np.asarray(a), none if b is None else np.asarray(b))
                             for d, a, b in zip(data, firsts, lasts, strict=True)], columns=CLEANED.names)

    joined = texts.join(repeated.hint("merge"), "doc", "left")
    return joined.select(F.col("doc").alias(doc_id), clean("data", "firsts", "lasts").alias("c")).select(doc_id, "c.*")
