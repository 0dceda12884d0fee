"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.session import lineage_cut


def _star(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours to the smallest node near it. ``edges`` lead from ``a`` to ``b``."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node that a path leads to; isolated nodes are absent.

    ``edges`` has two key columns; order, loops, repeats and nulls don't matter. Rounds of linking larger, then
    smaller neighbours to each node's smallest neighbour turn every component into a star. The number of rounds
    grows with the logarithm of the size. Each round is stored in the shared checkpoint folder.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(f"a != b").distinct()
    edges, before = lineage_cut(edges), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _star(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        edges = lineage_cut(small.where("a != b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
