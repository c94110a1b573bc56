"""Packing: concatenate all documents' tokens and cut them into sequences of equal length.

A first pass stores each document's ids with its offset among the tokens of
its partition; prefix sums over the partition totals turn these into global
offsets, and fixed windows over them cut the documents into pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from quotecraft.llm.storage import stored
from quotecraft.llm.tokens import encode, vocabulary_path

END_ID = 1
ID_BYTES = 4


def tokenized(docs: DataFrame, doc_id: str, text: str, vocabulary: str, end_id: int) -> DataFrame:
    """Each document's ids, closed by ``end_id``, and their offset within the partition."""

    def encode_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [np.append(encode(t, vocabulary, control=True), np.uint32(end_id)) for t in batch["text"]]
            sizes = np.array([len(x) for x in ids], "int64")
            ends = offset + np.cumsum(sizes)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "part": part, "part_offset": ends - sizes,
                                "doc_tokens": sizes, "ids": [x.tobytes() for x in ids]})
            offset = int(ends[-1]) if len(ends) else offset

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(encode_all, StructType([
        StructField("doc_id", rows.schema["doc_id"].dataType), StructField("part", IntegerType()),
        StructField("part_offset", LongType()), StructField("doc_tokens", LongType()), StructField("ids", BinaryType())]))


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 2048,
         vocabulary: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents laid end to end into sequences of ``length`` tokens.

    Every sequence but the last is full, so less than one sequence is padding.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit integers,
    ``start`` its place in the document and ``offset`` its place in the
    sequence. A null or empty text is its end token alone; an empty table
    gives no pieces; repeated rows are packed as often as they occur.
    """
    tokens = stored(tokenized(docs, doc_id, text, vocabulary or vocabulary_path(), end_id), "tokens")
    # One row per partition of the first pass: far fewer than Spark's own task records.
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    at = F.col("base") + F.col("part_offset")
    placed = tokens.join(F.broadcast(bases), "part").withColumn("at", at).withColumn(
        "sequence_id", F.explode(F.sequence(F.floor(F.col("at") / length),
                                            F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at"))
    end = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("at"))
    cut = placed.withColumn("start", start).withColumn("length", end - start)
    return cut.select(
        "doc_id", "start", "length",
        F.substring("ids", (F.col("start") * ID_BYTES + 1).cast("int"), (F.col("length") * ID_BYTES).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", (F.col("at") + F.col("start") - F.col("sequence_id") * length).alias("offset"))
