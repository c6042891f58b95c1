"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from junctura.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``, one orderable type) with its component.

    Returns ``node`` and ``component``, the smallest node reachable from it.
    Nodes without an edge to another node do not appear; null ends are ignored.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours its smallest neighbour, then its smaller ones.  Path lengths
    shrink by a constant factor each time, so rounds grow with the logarithm
    of the longest chain.  Minima are aggregates that combine before the
    shuffle, so a node with very many edges is not gathered in one task.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = materialize(ordered.filter("a > b and a is not null and b is not null").distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("_low"))
        larger = (
            both.join(lowest, "a")
            .filter("b > a")
            .select(F.col("b").alias("a"), F.least("a", "_low").alias("b"))
            .unionByName(stars.join(lowest, "a").select("a", F.col("_low").alias("b")))
            .distinct()
        )
        lowest = larger.groupBy("a").agg(F.min("b").alias("_low"))
        smaller = larger.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("_low").alias("b")), F.struct(F.col("b").alias("a"), F.col("_low").alias("b")))).alias("e")
        )
        stars = materialize(smaller.select("e.a", "e.b").filter("a > b").distinct())
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return roots.unionByName(stars.select(F.col("a").alias("node"), F.col("b").alias("component")))
