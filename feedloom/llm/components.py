"""Connected components of a graph held in a frame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.batches import stored


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Moves edges of each ``a`` to its smallest neighbour or itself, for the neighbours that ``keep`` selects."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b"))


def _is_settled(edges: DataFrame) -> bool:
    """Whether every ``a`` has a single edge and no ``b`` has any."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return sums.where("out > 1 or out > 0 and into > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the edges ``a``, ``b``.

    Alternates two steps until every node points at its component: neighbours
    larger than a node move to its smallest neighbour, then smaller ones do.
    The number of rounds grows with the logarithm of a chain's length.  No
    step gathers a node's edges in one task: smallest neighbours are combined
    before they are sent, and the joins can be split where a node has very
    many edges.
    """
    larger_first = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stored(larger_first.distinct(), "components")
    while not _is_settled(now):
        large = stored(_to_smallest(now.union(now.select("b", "a")), "b > a").distinct(), "components")
        smallest = large.groupBy("a").agg(F.min("b").alias("b"))
        small = _to_smallest(large, "b <> least").union(smallest)
        now = stored(small.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                     "components")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(now.select("b", "b").distinct())
