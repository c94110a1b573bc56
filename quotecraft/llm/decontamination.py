"""Benchmark decontamination: find short test items inside documents of any length.

Test items are partitioned by size. For each partition a document is read as
overlapping windows a few times as long as its items, so an item and the
window that holds it stay similar however long the document is. MinHash
collisions between items and windows propose pairs; the exact share of the
item's shingles that the document contains decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quotecraft.llm.storage import stored
from quotecraft.llm.words import SHINGLE_WORDS, blocks, mix, normal_text, shingles

CONTAINMENT = 0.8
# Items whose sizes differ by less than this factor share a partition.
SIZE_RATIO = 1.5
# An item of a window's least size has a third of its shingles: it is missed once in 400,000 times.
HASHES = 32
# Items searched for in one pass over the documents, which bounds what each task holds.
ITEMS_PER_PASS = 50_000


@dataclass
class SizeClass:
    """Items of similar size: ``longest`` shingles at most, with their sorted minima for each hash."""

    longest: int
    minima: list[np.ndarray]
    owners: list[np.ndarray]


def size_classes(items: list[np.ndarray]) -> list[SizeClass]:
    """Partition items, given as distinct shingles, by size."""
    order = sorted((i for i in range(len(items)) if len(items[i])), key=lambda i: len(items[i]))
    classes: list[list[int]] = []
    for i in order:
        if classes and len(items[i]) <= SIZE_RATIO * len(items[classes[-1][0]]):
            classes[-1].append(i)
        else:
            classes.append([i])
    out = []
    for members in classes:
        minima, owners = [], []
        for seed in range(HASHES):
            least = np.array([mix(items[i], seed).min() for i in members], "uint64")
            by_value = np.argsort(least)
            minima.append(least[by_value])
            owners.append(np.array(members)[by_value])
        out.append(SizeClass(len(items[members[-1]]), minima, owners))
    return out


def candidates(runs: np.ndarray, bounds: np.ndarray, classes: list[SizeClass]) -> set[tuple[int, int]]:
    """Pairs of a text and an item that agree on a minimum in one of the text's windows."""
    sizes = np.diff(bounds)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return set()
    # Per class: the texts' blocks of ``longest`` runs; two neighbouring blocks are a window.
    cuts = []
    for c in classes:
        n = -(-sizes[filled] // c.longest)
        first = np.repeat(np.cumsum(n) - n, n)
        starts = np.repeat(bounds[filled], n) + (np.arange(int(n.sum())) - first) * c.longest
        owner = np.repeat(filled, n)
        cuts.append((starts, owner, np.append(owner[1:] == owner[:-1], False)))
    found: set[tuple[int, int]] = set()
    for seed in range(HASHES):
        hashed = mix(runs, seed)
        for c, (starts, owner, joined) in zip(classes, cuts, strict=True):
            least = np.minimum.reduceat(hashed, starts)
            window = np.where(joined, np.minimum(least, np.append(least[1:], least[-1])), least)
            low = np.searchsorted(c.minima[seed], window, "left")
            hit = np.flatnonzero(c.minima[seed][np.minimum(low, len(c.minima[seed]) - 1)] == window)
            high = np.searchsorted(c.minima[seed], window[hit], "right")
            for w, a, b in zip(hit, low[hit], high, strict=True):
                found.update((int(owner[w]), int(i)) for i in c.owners[seed][a:b])
    return found


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id",
                    text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least ``containment``.

    Returns ``doc_id, item_id, containment`` once per pair. Items of fewer
    than five words are left out: they occur by chance. Null and empty texts
    match nothing, equal items all match, repeated document rows repeat their
    pairs, and no items or no documents give no pairs.
    """
    normal = items.select(F.col(item_id).alias("item_id"), normal_text(F.col(text)).alias("text"))
    normal = normal.where(F.size(F.split("text", " ")) >= SHINGLE_WORDS).distinct()
    passes = max(1, -(-normal.count() // ITEMS_PER_PASS))
    rows = docs.select(F.col(doc_id).alias("doc_id"), normal_text(F.col(text)).alias("text"))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = (_search(rows, normal.where(part == i).toPandas(), normal.schema["item_id"], containment) for i in range(passes))
    # With several passes each is finished and stored before the next one's items are read.
    return reduce(DataFrame.unionAll, (stored(one, "contained-items") if passes > 1 else one for one in found))


def _search(rows: DataFrame, items: pd.DataFrame, item_field: StructField, containment: float) -> DataFrame:
    runs, bounds = shingles(items["text"].tolist())
    sets = [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    ids, classes = items["item_id"].tolist(), size_classes(sets)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, doc_ids, out = batch["text"].tolist(), batch["doc_id"].tolist(), []
            for start, end in blocks(texts):
                own, at = shingles(texts[start:end])
                for doc, item in sorted(candidates(own, at, classes)):
                    share = float(np.isin(sets[item], own[at[doc]:at[doc + 1]]).mean())
                    if share >= containment:
                        out.append((doc_ids[start + doc], ids[item], share))
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "containment"])

    return rows.mapInPandas(search, StructType([
        StructField("doc_id", rows.schema["doc_id"].dataType), StructField("item_id", item_field.dataType),
        StructField("containment", DoubleType())]))
