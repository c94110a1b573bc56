"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecraft.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``a, b`` links but the smallest of each component.

    Large-star and small-star steps alternate until every node links straight
    to the smallest node it can reach. Each step takes minima per node, which
    Spark combines before the shuffle, and joins them back; a node with many
    links is thus never gathered in one place. The joins merge, since a broadcast
    would pass the minima of all nodes through the driver. Links that already
    lead straight to the smallest node, as in an earlier result, need no step.
    Null ends and links from a node to itself are ignored.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    while not _settled(edges):
        both = _pairs(edges, ("a", "b"), ("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = _pairs(large.join(low.hint("merge"), "a"), ("a", "m"), ("b", "m"))
        edges = stored(small.where("a != b").distinct(), "stars")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _pairs(rows: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """A link ``a, b`` per row for each two of its columns."""
    return rows.select(F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in ends])))


def _settled(edges: DataFrame) -> bool:
    """Whether each node has one link to a smaller node, which has none itself."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
    return not nodes.agg(F.count_if(F.expr("ups > 1 or ups = 1 and least = 0"))).first()[0]
