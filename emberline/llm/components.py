"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, from links ``a`` - ``b``.

    Alternates two steps: neighbours above a node move to its smallest
    neighbour, then neighbours below it do. Every component ends as a star
    after a number of rounds that grows with the logarithm of its size. Each
    round is checkpointed, and no node's neighbours are gathered in one place.
    """
    edges = cut_lineage(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    while True:
        moved = cut_lineage(hang(hang(edges, above=True), above=False))
        # A star's edges are left as they are, so no new edge means that all are stars.
        if not moved.join(edges, ["a", "b"], "left_anti").take(1) and moved.count() == edges.count():
            return moved.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = moved


def hang(edges: DataFrame, above: bool) -> DataFrame:
    """Move the neighbours above (or below) each node to its smallest neighbour."""
    if above:
        sides = edges.union(edges.select("b", "a"))
        smallest = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = sides.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        moved = (edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(smallest.select("a", F.col("m").alias("b"))))
    return moved.filter("a != b").distinct()
