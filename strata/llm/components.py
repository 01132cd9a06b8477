"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the ``(a, b)`` edges; the component is its least node.

    Alternates large-star and small-star steps: each node hands its larger neighbours, then its
    smaller ones, to the least node it knows. Every edge list is a table of pairs, so no component
    is ever gathered, and the rounds grow with the logarithm of the longest chain. Each round is
    written to the session's checkpoint folder, which keeps the plan short and survives lost
    executors. Loops and repeated edges are allowed; without edges the result is empty.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        links = _star(_star(links, larger=True), larger=False).checkpoint()
        # The stars are stable once a whole round leaves the edges as they were.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots).distinct()


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """One step: a node's larger (or smaller) neighbours are linked to the least node around it."""
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()
