"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.operators.sizing import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex of ``edges`` (columns ``a``, ``b``) with the smallest
    vertex it can reach: columns ``id`` and ``component``.

    Alternates two steps until nothing changes: every vertex links its larger
    neighbours, then its smaller ones, to the smallest of its neighbourhood.
    The number of steps grows with the logarithm of the longest path. Each
    step is written to the shared folder, so a lost executor costs one step.
    Vertices without an edge to another one are not listed.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = materialize(links.where("a <> b").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        links = _star(both, "b > a")
        links = _star(links, "b < a", with_self=True)


def _star(links: DataFrame, chosen: str, with_self: bool = False) -> DataFrame:
    """Link the chosen neighbours of each vertex ``a`` to its least neighbour."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    least = materialize(least.select("a", F.least("a", "m").alias("m")), "least")
    moved = links.where(chosen).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if with_self:
        moved = moved.union(least)
    return materialize(moved.where("a <> b").distinct(), "links")
