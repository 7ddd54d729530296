"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.tables import stored


def _smallest(edges: DataFrame) -> DataFrame:
    """Every node with the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the edges ``(a, b)``.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  Every
    component ends as a star around its smallest node after a number of
    steps that grows with the logarithm of its size.  Each step is stored, so
    lineage stays short.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "edges")
        # Here every edge points down, so a node's neighbours are its smaller ones.
        lows = _smallest(large)
        small = large.join(lows, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(lows.select("a", F.col("low").alias("b"))).distinct(), "edges")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
