"""Near-duplicate documents by order MinHash, verified by alignment.

Each sketch samples the two five-word shingles of a document with the smallest
hashes, labelled by occurrence so that repetition counts, and keeps their order
in the text. Documents that share a sketch are candidates, and their words are
aligned: the edit distance may be a fifth of the longer text's words at most, so
a changed word counts once and not with every shingle that holds it. A few pairs per document connect most
groups; then all other pairs that share a sketch are compared unless they are
in one group already.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from quotecraft.llm.components import components
from quotecraft.llm.storage import stored
from quotecraft.llm.words import blocks, mix, normal_text, sequences, shingles

SIMILARITY = 0.8
# Documents with 5% of their words changed share about 3/5 of their shingles: all sketches miss them once in 1,000 times.
SKETCHES = 16
PLACE_BITS = np.uint64(24)
PLACES = np.uint64((1 << 24) - 1)
LAST = np.uint64(0xFFFFFFFFFFFFFFFF)
FIRST_BAND = 8
CELLS = 1 << 16
# A band takes as long for this many pairs as for one; fewer are aligned one by one, unless they are long.
FEW_PAIRS = 32
LONG_WORDS = 5000
# Documents of one sketch are compared in blocks of about this many.
BLOCK_DOCS = 256


def order_sketches(runs: np.ndarray, bounds: np.ndarray, sketches: int = SKETCHES) -> np.ndarray:
    """Sketches of each text that has shingles, one row per text."""
    sizes = np.diff(bounds)
    sizes = sizes[sizes > 0]
    if not len(sizes):
        return np.zeros((0, sketches), "int64")
    starts = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(sizes), dtype="uint64"), sizes)
    place = (np.arange(len(runs)) - np.repeat(starts, sizes)).astype("uint64") & PLACES
    # How often each shingle occurred before in its text.
    keyed = mix(runs ^ mix(text + np.uint64(1)))
    order = np.argsort(keyed, kind="stable")
    new = np.append(True, keyed[order][1:] != keyed[order][:-1])
    since = np.arange(len(runs)) - np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
    labelled = runs.copy()
    labelled[order] += since.astype("uint64") * np.uint64(0xD6E8FEB86659FD93)
    out = np.empty((len(sizes), sketches), "uint64")
    for k in range(sketches):
        hashed = mix(labelled, k + 1) & ~PLACES | place
        first = np.minimum.reduceat(hashed, starts)
        hashed[starts + (first & PLACES).astype("int64")] = LAST
        second = np.minimum.reduceat(hashed, starts)
        swapped = (first & PLACES) > (second & PLACES)
        a, b = np.where(swapped, second, first), np.where(swapped, first, second)
        out[:, k] = mix(a >> PLACE_BITS, k) + (b >> PLACE_BITS)
    return out.view("int64")


def _distances(pairs: list[tuple[np.ndarray, np.ndarray]], half: int) -> np.ndarray:
    """Edit distances of sequence pairs along paths that stay within ``half`` of the diagonal."""
    n = np.array([len(a) for a, _ in pairs])
    m = np.array([len(b) for _, b in pairs])
    width, rows = 2 * half + 1, int(n.max())
    left = np.zeros((len(pairs), rows), "uint64")
    right = np.zeros((len(pairs), rows + 2 * half + 1), "uint64")
    known = np.zeros(right.shape, bool)
    for i, (a, b) in enumerate(pairs):
        left[i, :len(a)] = a
        keep = min(len(b), right.shape[1] - half)
        right[i, half:half + keep] = b[:keep]
        known[i, half:half + keep] = True
    step = np.arange(width, dtype="int32")
    far = np.int32(1 << 28)
    row = np.broadcast_to(np.where(step >= half, step - half, far), (len(pairs), width)).astype("int32")
    out = np.where(n == 0, m, far)
    for i in range(1, rows + 1):
        # Column d stands for the first i of one sequence against the first i + d - half of the other.
        differs = (left[:, i - 1:i] != right[:, i - 1:i - 1 + width]) | ~known[:, i - 1:i - 1 + width]
        new = row + differs
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + 1)
        if i <= half:
            new[:, :half - i] = far
        row = np.minimum.accumulate(new - step, axis=1) + step
        done = np.flatnonzero(n == i)
        out[done] = row[done, m[done] - i + half]
    return out


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Edit distance of two sequences of any likeness.

    Whole numbers hold a column of the table, a bit per word of ``a``: where it
    rises and where it falls from one word to the next.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    rises, falls = full, 0
    for word in b.tolist():
        same = places.get(word, 0) | falls
        level = (((same & rises) + rises) ^ rises | same) & full
        right = (falls | full ^ (rises | level)) << 1 | 1
        falls = right & level
        rises = ((rises & level) << 1 | full ^ (full & (right | level))) & full
    return len(b) + rises.bit_count() - falls.bit_count()


def _in_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share, repeats counted."""
    (x, nx), (y, ny) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(np.minimum(nx[i], ny[j]).sum())


def aligned(pairs: Sequence[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> np.ndarray:
    """Whether each pair of sequences has an edit distance of at most ``1 - similarity`` of the longer one.

    A narrow band settles most true pairs of a large batch, since its distance
    can only be too large; the others are aligned in full, one by one.
    """
    longer = np.array([max(len(a), len(b)) for a, b in pairs], "int64")
    allowed = np.floor((1 - similarity) * longer + 1e-9).astype("int64")
    out = np.zeros(len(pairs), bool)
    # What two sequences have in common bounds their similarity from above.
    common = np.array([_in_common(a, b) for a, b in pairs], "int64")
    apart = np.array([abs(len(a) - len(b)) for a, b in pairs], "int64")
    open_ = np.flatnonzero((longer - common <= allowed) & (apart <= allowed))
    half = np.maximum(np.minimum(allowed, apart + FIRST_BAND), 1)
    open_ = open_[np.lexsort((longer[open_], half[open_]))]
    at = 0
    while at < len(open_):
        # Pairs of like length and band run together, as many as fit.
        end = at + 1
        while (end < len(open_) and longer[open_[end]] <= 1.2 * longer[open_[at]] + 8
               and half[open_[end]] <= 1.2 * half[open_[at]] + 2 and (end - at) * (2 * half[open_[end]] + 1) < CELLS):
            end += 1
        group = open_[at:end]
        if len(group) * (1 + longer[group].max() / LONG_WORDS) >= FEW_PAIRS:
            out[group] = _distances([pairs[i] for i in group], int(half[group].max())) <= allowed[group]
        at = end
    for i in open_[~out[open_]]:
        out[i] = edit_distance(*pairs[i]) <= allowed[i]
    return out


def _sketched(docs: DataFrame) -> DataFrame:
    """``id, digest, sketches`` of each document with words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            rows = [order_sketches(*shingles(texts[a:b])) for a, b in blocks(texts)]
            yield pd.DataFrame({"id": batch["id"], "digest": batch["digest"],
                                "sketches": list(np.concatenate(rows)) if rows else []})

    normal = docs.where("text != ''").withColumn("digest", F.unhex(F.md5("text")))
    return normal.select("id", "digest", "text").mapInPandas(sketch, StructType([
        normal.schema["id"], normal.schema["digest"], StructField("sketches", ArrayType(LongType()))]))


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs ``a > b`` with the number of sketches that propose them.

    Within the documents of one sketch, each meets the smallest, and the
    smallest of those that share the next sketch too: a pair per document, not
    per pair of documents.
    """
    rows = texts.select("id", F.posexplode("sketches").alias("k", "value"),
                        "sketches").withColumn("next", F.element_at("sketches", (F.col("k") + 1) % SKETCHES + 1))
    rows = rows.drop("sketches")
    pairs = []
    for keys in (["k", "value"], ["k", "value", "next"]):
        first = rows.groupBy(*keys).agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
        pairs.append(rows.join(first.hint("merge"), keys).where("id != b").select(F.col("id").alias("a"), "b"))
    return pairs[0].unionAll(pairs[1]).groupBy("a", "b").agg(F.count("*").alias("shared"))


def _linked(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the candidate pairs whose texts align."""
    columns = pairs.columns

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = []
            for side in ("text_a", "text_b"):
                runs, at = sequences(batch[side].tolist())
                both.append([runs[x:y] for x, y in zip(at[:-1], at[1:], strict=True)])
            yield batch[columns][aligned(list(zip(*both, strict=True)), similarity)]

    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).hint("merge"), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")).hint("merge"), "b"))
    return joined.select(*columns, "text_a", "text_b").mapInPandas(verify, pairs.schema)


def unlinked(texts: Sequence[str], sketches: np.ndarray, groups: np.ndarray, sides: np.ndarray, k: int,
             similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links between different groups among texts that share sketch ``k``.

    Texts on two sides are compared across, texts on one side with each other.
    Pairs that share an earlier sketch are left to that one. Two groups that
    a link joins count as one from then on.
    """
    runs, at = sequences(texts)
    parts = [runs[x:y] for x, y in zip(at[:-1], at[1:], strict=True)]
    distinct, times = zip(*[np.unique(p, return_counts=True) for p in parts], strict=True)
    sizes, kinds, times = np.diff(at), np.array([len(d) for d in distinct]), np.concatenate(times)
    names, codes = np.unique(np.concatenate(distinct), return_inverse=True)
    starts = np.cumsum(kinds) - kinds
    across, groups, out = len(np.unique(sides)) > 1, groups.copy(), []
    for a in range(len(texts) - 1):
        rest = np.arange(a + 1, len(texts))
        rest = rest[(groups[rest] != groups[a]) & ((sides[rest] != sides[a]) | (not across))]
        rest = rest[~(sketches[rest, :k] == sketches[a, :k]).any(1)]
        if not len(rest):
            continue
        held = np.zeros(len(names), "int32")
        own = slice(starts[a], starts[a] + kinds[a])
        held[codes[own]] = times[own]
        common = np.add.reduceat(np.minimum(held[codes], times), starts)[rest]
        longer = np.maximum(sizes[rest], sizes[a])
        rest = rest[longer - common <= np.floor((1 - similarity) * longer + 1e-9)]
        for b in rest[aligned([(parts[a], parts[b]) for b in rest], similarity)] if len(rest) else ():
            out.append((a, int(b)))
            groups[groups == groups[b]] = groups[a]
    return out


def _missed(texts: DataFrame, found: DataFrame, held: DataFrame, similarity: float) -> DataFrame:
    """Links between the classes of documents that share a sketch, are in different classes and were not compared yet."""
    rows = (texts.select("id", "sketches").join(found.withColumnRenamed("node", "id").hint("merge"), "id", "left")
            .select("id", "sketches", F.coalesce("component", "id").alias("root"), F.posexplode("sketches").alias("k", "value")))
    # The smallest id of a sketch has met all others.
    mixed = (rows.groupBy("k", "value").agg(F.min("id").alias("first"), F.count("*").alias("n"),
                                            F.min("root").alias("low"), F.max("root").alias("high"))
             .where("n > 2 and low != high").select("k", "value", "first", F.ceil(F.col("n") / BLOCK_DOCS).alias("blocks")))
    members = rows.join(mixed.hint("merge"), ["k", "value"]).where("id != first").join(held.hint("merge"), "id")
    # Every two blocks of a sketch meet in one place, so no task holds more than two.
    placed = (members.withColumn("side", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumn("i", F.least("side", "other")).withColumn("j", F.greatest("side", "other")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        i, j, sides, roots = group["i"].iloc[0], group["j"].iloc[0], group["side"].to_numpy(), group["root"].tolist()
        links = []
        if i == j or len(np.unique(sides)) > 1:
            links = unlinked(group["text"].tolist(), np.stack(group["sketches"]), pd.factorize(group["root"])[0], sides,
                             int(group["k"].iloc[0]), similarity)
        return pd.DataFrame([(roots[a], roots[b]) for a, b in links], columns=["a", "b"])

    kind = texts.schema["id"].dataType
    return (placed.select("k", "value", "i", "j", "side", "id", "root", "sketches", "text").groupBy("k", "value", "i", "j")
            .applyInPandas(compare, StructType([StructField("a", kind), StructField("b", kind)])))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` per row: the smallest id among the documents it is linked to, directly or not.

    Texts that are equal but for case, punctuation and blanks are one class
    from the start and are compared once. Texts without words, null texts
    among them, and rows without an id are never duplicates. Ids are unique;
    rows that repeat an id share its class. An empty table gives no rows.
    """
    rows = docs.select(F.col(doc_id).alias("id"), normal_text(F.col(text)).alias("text"))
    sketched = stored(_sketched(rows.where("id is not null")), "sketches")
    texts = stored(sketched.groupBy("digest").agg(F.min_by("sketches", "id").alias("sketches"), F.min("id").alias("id")),
                   "texts")
    pairs = stored(_candidates(texts), "candidates")
    ends = pairs.select(F.col("a").alias("id")).unionAll(pairs.select(F.col("b").alias("id"))).distinct()
    # All joins merge: these tables grow with the corpus, and a broadcast would gather one whole on the driver.
    held = stored(rows.join(ends.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    # First each document with the one it shares most sketches with; that connects most of a large group.
    best = pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b"))
    found = components(stored(_linked(best, held, similarity), "links"))
    # Then every other candidate pair that is not connected yet.
    root = lambda side: F.coalesce(F.col(f"root_{side}"), F.col(side))
    named = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"root_{side}")).hint("merge")
    rest = (pairs.join(best.hint("merge"), ["a", "b"], "left_anti").join(named("a"), "a", "left").join(named("b"), "b", "left")
            .select("a", "b", root("a").alias("root_a"), root("b").alias("root_b")).where("root_a != root_b"))
    # Later links join whole classes, so the classes found before are not worked out again.
    joined = lambda links: components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(links))
    found = joined(stored(_linked(rest, held, similarity).select("root_a", "root_b"), "more-links"))
    found = joined(stored(_missed(texts, found, held, similarity), "missed-links"))
    nodes = texts.select("digest", F.col("id").alias("node")).hint("merge")
    classes = sketched.join(nodes, "digest").join(found.hint("merge"), "node", "left").select(
        "id", F.coalesce("component", "node").alias("class_id")).dropDuplicates(["id"])
    return (docs.select(F.col(doc_id).alias("id")).join(classes.hint("merge"), "id", "left")
            .select(F.col("id").alias(doc_id), F.coalesce("class_id", "id").alias("class_id")))
