"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accessatlas.sources.store import discard, materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step: hang neighbours of a node on its least neighbour.

    The least neighbour is a grouped minimum joined back, so a node with very
    many neighbours is never gathered in one task.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
               .union(least.select("a", F.col("least").alias("b"))))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two long columns. Returns (node, component) for every
    node with an edge to another node; the component is its least node.

    Alternates large-star and small-star contractions until the edges no
    longer change; each round is stored, so lineage stays short.
    """
    a, b = edges.columns
    current = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct()
    seen = None
    while True:
        before, current = current, materialize(_star(_star(current, large=True), large=False))
        discard(before)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
