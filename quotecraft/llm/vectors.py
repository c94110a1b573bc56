"""Near-duplicate embeddings by lattice hashing.

Each table projects unit vectors to eight random directions and decodes the
result to the nearest point of the E8 lattice, the densest packing there. A
vector is stored under its own cell and looked up in the cells around it, so
close vectors on either side of a border meet. Cosines in double precision
decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from quotecraft.llm.components import components
from quotecraft.llm.storage import stored

COSINE = 0.95
TABLES = 8
PROBES = 12
# Lattice cells per unit of a projected coordinate; larger means fewer strangers in a cell.
SCALE = 1.5


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points as doubled integers: all even or all odd, with a sum divisible by four."""

    def even_sum(y: np.ndarray) -> np.ndarray:
        r = np.rint(y)
        odd = np.flatnonzero(r.sum(1) % 2)
        worst = np.abs(y[odd] - r[odd]).argmax(1)
        r[odd, worst] += np.where(y[odd, worst] >= r[odd, worst], 1, -1)
        return r

    whole, half = even_sum(x), even_sum(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1)
    return np.rint(2 * np.where(closer[:, None], whole, half)).astype("int64")


def roots() -> np.ndarray:
    """The 240 shortest lattice vectors, doubled: the steps to neighbouring cells."""
    out = []
    for i in range(8):
        for j in range(i):
            for a in (-2, 2):
                for b in (-2, 2):
                    v = np.zeros(8, "int64")
                    v[i], v[j] = a, b
                    out.append(v)
    signs = 1 - 2 * ((np.arange(256)[:, None] >> np.arange(8)) & 1)
    return np.concatenate([np.array(out), signs[signs.prod(1) == 1]])


def cell_keys(unit: np.ndarray, table: int, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """Keys of each vector's own cell, then of the neighbouring cells nearest to it."""
    rng = np.random.default_rng(table)
    x = unit @ rng.normal(size=(unit.shape[1], 8)) * scale
    own = nearest_e8(x)
    near = roots()
    # The distance to a neighbour's centre falls with the step's product with the remainder.
    gain = (x - own / 2) @ near.T
    order = np.argsort(-gain, axis=1, kind="stable")[:, :probes]
    cells = np.concatenate([own[:, None, :], own[:, None, :] + near[order]], axis=1)
    weights = np.random.default_rng(10_000 + table).integers(1, 1 << 62, 8, dtype="int64")
    return (cells * weights).sum(2)


def _signed(vectors: DataFrame) -> DataFrame:
    """One row per vector, table and cell; ``probe`` is 0 in the vector's own cell."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            for dim, same in batch.groupby(batch["unit"].map(len)):
                unit = np.frombuffer(b"".join(same["unit"]), "float64").reshape(len(same), dim // 8)
                for table in range(TABLES):
                    keys = cell_keys(unit, table)
                    yield pd.DataFrame({"table": table * 100_000 + dim // 8, "cell": keys.ravel(),
                                        "probe": np.tile(np.arange(keys.shape[1]), len(same)),
                                        "id": np.repeat(same["id"].to_numpy(), keys.shape[1])})

    return vectors.select("id", "unit").mapInPandas(sign, StructType([
        StructField("table", IntegerType()), StructField("cell", LongType()), StructField("probe", IntegerType()),
        StructField("id", LongType())]))


def _units(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``id, unit`` with the vector scaled to length one in double precision, null where it can't link."""

    def scale(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units = []
            for v in batch["v"]:
                x = np.array([], "float64") if v is None else np.array([np.nan if c is None else c for c in v], "float64")
                top = np.abs(x).max() if len(x) else 0.0
                x = x / top if np.isfinite(top) and top > 0 else None
                units.append(None if x is None else (x / np.sqrt((x * x).sum())).tobytes())
            yield pd.DataFrame({"id": batch["id"], "unit": units})

    return vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v")).mapInPandas(
        scale, StructType([StructField("id", LongType()), StructField("unit", BinaryType())]))


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id`` for every vector.

    Vectors with a cosine of at least ``cosine`` are linked; ``n_links`` counts
    the others linked directly and ``component_id`` is the smallest id that
    links reach. Equal directions are compared once and counted as often as
    they occur. Null, empty and zero vectors and those with a null or
    non-finite component link with nothing, nor do vectors of different
    lengths.
    """
    units = stored(_units(vectors, vec_id, embedding), "units")
    groups = stored(units.where("unit is not null and id is not null").groupBy("unit")
                    .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "directions")
    cells = stored(_signed(groups), "cells")
    own = cells.where("probe = 0").select("table", "cell", F.col("id").alias("b"))
    pairs = stored(cells.join(own, ["table", "cell"]).where("id != b")
                   .select(F.greatest("id", "b").alias("a"), F.least("id", "b").alias("b")).distinct(), "pairs")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["unit_a"].map(len)):
                a, b = (np.frombuffer(b"".join(same[c]), "float64").reshape(len(same), -1) for c in ("unit_a", "unit_b"))
                yield same.loc[(a * b).sum(1) >= cosine, ["a", "b", "copies_a", "copies_b"]]

    side = lambda s: groups.select(F.col("id").alias(s), F.col("unit").alias(f"unit_{s}"), F.col("copies").alias(f"copies_{s}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").where("length(unit_a) = length(unit_b)")
    links = stored(both.select("a", "b", "copies_a", "copies_b", "unit_a", "unit_b").mapInPandas(
        verify, "a long, b long, copies_a long, copies_b long"), "vector-links")
    counts = (links.select(F.col("a").alias("id"), F.col("copies_b").alias("n"))
              .unionAll(links.select(F.col("b").alias("id"), F.col("copies_a").alias("n")))
              .groupBy("id").agg(F.sum("n").alias("n")))
    joined = components(links.select("a", "b")).withColumnRenamed("node", "id")
    classes = groups.join(counts, "id", "left").join(joined, "id", "left").select(
        "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return units.join(classes, "unit", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
