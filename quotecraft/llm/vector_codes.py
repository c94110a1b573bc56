"""Vectors compressed to short codes of codebook entries.

A vector is cut into equal parts, and each part is replaced by the nearest
entry of its own codebook. Entries are found by equal-average search: they lie
sorted by the sum of their components, and the search moves outward from the
part's own sum. By Cauchy-Schwarz two parts of d components whose sums differ
by g are at least g^2/d apart, so the search ends as soon as that passes the
best distance found. All arithmetic is on integers and thus exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from quotecraft.llm.storage import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Steps per unit of a component in fixed point.
SCALE = 4096
# Fixed-point components must stay below this, so that sums of them fit 64 bits.
LARGEST = 1 << 31


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of every point, ties to the lower index, and the squared distance to it."""
    size, width = entries.shape
    if width * 2 * max(abs(int(a.min(initial=0))) + int(a.max(initial=0)) for a in (points, entries)) >= 1 << 31:
        points, entries = points.astype(object), entries.astype(object)
    order = np.argsort(entries.sum(1), kind="stable")
    sums, centre = entries.sum(1)[order], points.sum(1)
    above = np.searchsorted(sums, centre)
    below = above - 1
    best, pick = np.zeros(len(points), points.dtype), np.full(len(points), size)
    live = np.arange(len(points))
    for _ in range(size):
        down, up, middle = below[live], above[live], centre[live]
        gap_down, gap_up = middle - sums[np.maximum(down, 0)], sums[np.minimum(up, size - 1)] - middle
        downward = (up == size) | ((down >= 0) & (gap_down <= gap_up))
        gap = np.where(downward, gap_down, gap_up)
        near = (pick[live] == size) | (gap * gap <= width * best[live])
        live, downward = live[near], downward[near]
        if not len(live):
            break
        entry = order[np.where(downward, below[live], above[live])]
        distance = ((points[live] - entries[entry]) ** 2).sum(1)
        better = (pick[live] == size) | (distance < best[live]) | ((distance == best[live]) & (entry < pick[live]))
        best[live[better]], pick[live[better]] = distance[better], entry[better]
        below[live[downward]] -= 1
        above[live[~downward]] += 1
    return pick, best.astype("int64")


def _fixed(vectors: DataFrame, embedding: str) -> DataFrame:
    """The other columns and ``_fixed``, the components as 64-bit integers; unusable vectors are left out."""

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            starts = np.append(0, ends[:-1]) if len(ends) else ends
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype("float64")
            faults = np.append(0, np.cumsum(~np.isfinite(flat)))
            good = np.flatnonzero((ends > starts) & (faults[ends] == faults[starts]))
            with np.errstate(invalid="ignore", over="ignore"):
                steps = np.floor(flat * SCALE)
            used = np.zeros(len(flat) + 1, "int64")
            np.add.at(used, starts[good], 1)
            np.add.at(used, ends[good], -1)
            steps = np.where(np.cumsum(used)[:-1] > 0, steps, 0)
            if (np.abs(steps) >= LARGEST).any():
                raise ValueError(f"a component is {LARGEST // SCALE} or more in size")
            whole = steps.astype("int64")
            data = pa.array([whole[starts[i]:ends[i]].tobytes() for i in good], pa.binary())
            rest = batch.take(pa.array(good)).columns[:-1]
            yield pa.RecordBatch.from_arrays([*rest, data], names=[*batch.schema.names[:-1], "_fixed"])

    rest = [c for c in vectors.columns if c not in (embedding, "_fixed")]
    given = vectors.select(*[F.col(f"`{c}`") for c in rest], F.col(embedding).cast("array<double>").alias("_vector"))
    return given.mapInArrow(scale, StructType([*given.schema.fields[:-1], StructField("_fixed", BinaryType())]))


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """Vectors of a batch as ``parts`` x rows x width."""
    flat = np.frombuffer(b"".join(column.to_pylist()), "int64")
    return flat.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _refined(fixed: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries moved to the mean of the parts nearest to them, rounded down."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.shape, "int64"), np.zeros((parts, entries), "int64")
        for batch in batches:
            if batch.num_rows:
                for part, points in enumerate(_parts(batch.column(0), parts)):
                    pick, _ = nearest(points, books[part])
                    np.add.at(totals[part], pick, points)
                    counts[part] += np.bincount(pick, minlength=entries)
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(totals.ravel()[used]), pa.array(np.repeat(counts.ravel(), width)[used])],
            names=["place", "total", "n"])

    sums = fixed.select("_fixed").mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n"))
    refined = books.copy().ravel()
    for row in sums.collect():  # one row per codebook component, however many vectors there are
        refined[row.place] = row.total // row.n
    return refined.reshape(books.shape)


def encode_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", parts: int = PARTS,
                   entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as parts x entries x components.

    The table has every column but the vector, with ``code`` (two hex digits per
    part, the entry's index) and ``error`` (squared fixed-point distance to the
    coded vector) in place of columns so named. Codebooks start as the parts of
    the vectors with the smallest ids; fewer vectors give fewer entries. Every
    round moves each entry to the mean of the parts nearest to it.

    Null and empty vectors and those with a null or non-finite component are
    left out, as are vectors whose length differs from that of the smallest
    id's. Repeated rows are coded one by one. An empty table gives no rows and
    empty codebooks. Components of 524288 or more in size raise an error, and
    so does a length that ``parts`` does not divide.
    """
    rest = [c for c in vectors.columns if c not in ("code", "error")]
    fixed = stored(_fixed(vectors.select(*[F.col(f"`{c}`") for c in rest]), embedding), "fixed-point")
    by_id = [F.asc_nulls_last(vec_id), F.asc("_fixed")]
    first = fixed.orderBy(*by_id).select("_fixed").first()
    size = len(first._fixed) if first else 0
    if size // 8 % parts:
        raise ValueError(f"vectors of {size // 8} components can't be cut into {parts} equal parts")
    fixed = fixed.where(F.octet_length("_fixed") == size)
    start = [r._fixed for r in fixed.orderBy(*by_id).select("_fixed").limit(entries).collect()]
    books = np.frombuffer(b"".join(start), "int64").reshape(len(start), parts, size // 8 // parts).transpose(1, 0, 2).copy()
    for _ in range(rounds if start else 0):
        books = _refined(fixed, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.zeros((batch.num_rows, parts), "int64"), np.zeros(batch.num_rows, "int64")
            for part, points in enumerate(_parts(batch.column(batch.num_columns - 1), parts) if batch.num_rows else []):
                pick, distance = nearest(points, books[part])
                codes[:, part] = pick
                error += distance
            text = pa.array(["".join(f"{c:02x}" for c in row) for row in codes.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], text, pa.array(error)],
                                             names=[*batch.schema.names[:-1], "code", "error"])

    schema = StructType([*fixed.schema.fields[:-1], StructField("code", StringType()), StructField("error", LongType())])
    return fixed.mapInArrow(encode, schema), books
