"""Connected components of a large graph, by passing the smallest neighbour on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(near: DataFrame, kept: str) -> DataFrame:
    """Link the neighbours (``kept``: which ones) of each node to the smallest of node and neighbours."""
    least = near.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    return (near.join(least, "a").where(kept)
            .select(F.col("b").alias("a"), F.col("least").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``: root is the smallest node it reaches.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then link the node and its smaller
    neighbours to their smallest.  Both keep the components as they are and
    shorten every path, so the number of steps grows with the logarithm of the
    longest path.  Each step's table is written to the shared folder.  Node ids
    must not be null; self-links make single nodes.  No edges give no rows.
    """
    singles = edges.select("a").union(edges.select("b")).distinct()
    now = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                   F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        larger = _to_smallest(_both_ways(now), "b > a").where("a <> b").distinct()
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (down.join(least, "a").where("b <> least")
                   .select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .union(least.select("a", F.col("least").alias("b"))).distinct())
        now = cut_lineage(smaller, "links")
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
    return (singles.withColumnRenamed("a", "node").join(now, F.col("node") == F.col("a"), "left")
            .select("node", F.coalesce("b", "node").alias("root")))
