"""Ranked lexical search with geometric blocking.

Documents are indexed by the words that the searched items use. The documents
of every posting list lie grouped by similarity, and each group has a summary:
the largest value that any of its documents has in each coordinate. A summary's
score for an item is at least that of every document in the group, so a group
is skipped exactly when its summary can't reach the item's current places.
Scores and bounds are integers, so the result is that of a full comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from quotecraft.llm.storage import stored

BEST = 10
# Lower-case letters for A-Z, and a blank for every ASCII character that is no letter or digit.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Items are searched together until they use this many different terms.
PASS_TERMS = 20_000
# Values that a table of documents and terms holds at once; more documents take turns.
CELLS = 1 << 24
TOP = StructType([StructField("item_id", LongType()), StructField("doc_id", LongType()), StructField("score", LongType())])


def terms(text: str) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and any other non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(FOLD).split()


def _passes(items: Iterable, most: int = PASS_TERMS) -> Iterator[tuple[list[int], list[set[bytes]]]]:
    """Items in groups that share at most ``most`` different terms; a longer item stands alone."""
    ids, sets, seen = [], [], set()
    for item in items:
        own = set(terms(item.text))
        if ids and len(seen | own) > most:
            yield ids, sets
            ids, sets, seen = [], [], set()
        ids.append(item.item_id)
        sets.append(own)
        seen |= own
    if ids:
        yield ids, sets


def _postings(docs: DataFrame, columns: dict[bytes, int]) -> DataFrame:
    """Length of every document, and which of the given terms it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = terms(text)
                held, times = np.unique([columns[w] for w in words if w in columns], return_counts=True)
                rows.append((doc, len(words), held.astype("int32").tobytes(), times.astype("int32").tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "held", "times"])

    return docs.mapInPandas(count, StructType([
        StructField("doc_id", LongType()), StructField("n", LongType()), StructField("held", BinaryType()),
        StructField("times", BinaryType())]))


def _frequencies(postings: DataFrame, size: int) -> np.ndarray:
    """The number of documents that hold each term."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, "int64")
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["held"]), "int32"), minlength=size)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"term": used, "n": total[used]})

    out = np.zeros(size, "int64")
    for row in postings.select("held").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row.term] = row.n
    return out


class BlockedSearch:
    """The best documents of one group of items among the documents seen so far.

    ``wanted`` has each item's terms as columns, which are numbered by falling
    weight. A document is judged in the list of the first term it shares with an
    item, so bounds in a term's list need only that column and those after it.
    """

    def __init__(self, wanted: list[np.ndarray], weights: np.ndarray, best: int):
        self.wanted, self.weights, self.best = wanted, weights, best
        self.floor = np.ones(len(wanted), "int64")
        self.ids = [np.zeros(0, "int64") for _ in wanted]
        self.scores = [np.zeros(0, "int64") for _ in wanted]
        asking: dict[int, list[int]] = {}
        for item, columns in enumerate(wanted):
            for column in columns:
                asking.setdefault(int(column), []).append(item)
        self.lists = []
        for column in sorted(asking):
            items = np.array(asking[column])
            later = [wanted[i][wanted[i] >= column] for i in items]
            shared = np.unique(np.concatenate(later))
            ask = np.zeros((len(shared), len(items)), "int64")
            for k, own in enumerate(later):
                ask[np.searchsorted(shared, own), k] = weights[own]
            self.lists.append((column, items, shared, ask))

    def add(self, ids: np.ndarray, values: np.ndarray) -> None:
        """Search more documents, given as rows of one value per term."""
        group = alike(values)
        order = np.argsort(group, kind="stable")
        ids, values, group = ids[order], values[order], group[order]
        scores = np.zeros((len(ids), len(self.wanted)), "int64")
        for column, items, shared, ask in self.lists:
            rows = np.flatnonzero(values[:, column])
            if not len(rows):
                continue
            starts = np.flatnonzero(np.append(True, group[rows[1:]] != group[rows[:-1]]))
            summaries = np.maximum.reduceat(values[np.ix_(rows, shared)], starts, axis=0)
            reaching = summaries @ ask >= self.floor[items]
            block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
            for k in np.flatnonzero(reaching.any(0)):
                item = items[k]
                judged = rows[reaching[block, k]]
                judged = judged[scores[judged, item] == 0]
                own = self.wanted[item]
                scores[judged, item] = values[np.ix_(judged, own)] @ self.weights[own]
        for item in np.flatnonzero((scores >= self.floor).any(0)):
            found = np.flatnonzero(scores[:, item] >= self.floor[item])
            score = np.append(self.scores[item], scores[found, item])
            doc = np.append(self.ids[item], ids[found])
            top = np.lexsort((doc, -score))[:self.best]
            self.scores[item], self.ids[item] = score[top], doc[top]
            if len(top) == self.best:
                self.floor[item] = score[top[-1]]


def alike(values: np.ndarray) -> np.ndarray:
    """A group for every row: the one of a few spread-out rows that it resembles most."""
    heads = values[::max(1, math.isqrt(len(values)))].astype("float32")
    heads /= np.sqrt((heads * heads).sum(1, keepdims=True)) + 1e-9
    return (values.astype("float32") @ heads.T).argmax(1)


def _search(postings: DataFrame, ids: list[int], wanted: list[np.ndarray], weights: np.ndarray, n_docs: int,
            n_terms: int, best: int) -> DataFrame:
    """The best documents of every task for each item."""
    at_once = max(16, CELLS // len(weights))
    # Rare terms first: their short lists settle the best places before the long lists are opened.
    by_weight = np.argsort(-weights, kind="stable")
    place = np.argsort(by_weight)
    weights, wanted = weights[by_weight], [np.sort(place[own]) for own in wanted]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = BlockedSearch(wanted, weights, best)
        for batch in batches:
            for start in range(0, len(batch), at_once):
                some = batch.iloc[start:start + at_once]
                held = np.frombuffer(b"".join(some["held"]), "int32")
                times = np.frombuffer(b"".join(some["times"]), "int32").astype("int64")
                row = np.repeat(np.arange(len(some)), some["held"].map(len).to_numpy() // 4)
                damping = 10 + 90 * some["n"].to_numpy("int64") * n_docs // n_terms
                values = np.zeros((len(some), len(weights)), "int32")
                values[row, place[held]] = 1_000_000_000 * times // (1000 * times + 8 * damping[row])
                found.add(some["doc_id"].to_numpy("int64"), values)
        yield pd.DataFrame({"item_id": np.repeat(ids, [len(own) for own in found.ids]),
                            "doc_id": np.concatenate(found.ids), "score": np.concatenate(found.scores)})

    return postings.where(F.octet_length("held") > 0).mapInPandas(search, TOP)


def rank_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each item that share a term with it.

    A term's weight is ``floor(1000 ln((2N+2)/(2df+1)))``, with N the documents
    that hold any term and df those that hold this one. A document scores, for
    each different term of the item, the weight times its occurrences, damped by
    their number and by the document's length in relation to the mean. Scores
    are whole numbers; only those above 0 count, and equal scores rank by
    ascending ``doc_id``.

    Null texts are empty. Rows without an id are left out. Documents with the
    same id rank one by one; items with the same id are one item with the terms
    of all its texts. No items or no documents give no rows.

    The items are taken from Spark a few at a time, as many as use 20,000
    different terms, and each such group is one pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    asked = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(
        F.concat_ws(" ", F.collect_set("text")).alias("text"))
    found = spark.createDataFrame([], TOP)
    for ids, sets in _passes(stored(asked, "items").toLocalIterator()):
        columns = {term: i for i, term in enumerate(sorted(set().union(*sets)))}
        if not columns:
            continue
        postings = stored(_postings(texts, columns), "postings")
        n_docs, n_terms = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                            for df in _frequencies(postings, len(columns)).tolist()])
        found = found.unionAll(stored(
            _search(postings, ids, [np.array(sorted(columns[t] for t in s), "int64") for s in sets], weights, n_docs,
                    n_terms, best), "found"))
    place = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")
