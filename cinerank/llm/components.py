"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialise


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node that it is linked with, from the
    columns ``a`` and ``b``.  A node without an edge to another has no row.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the least of them.  Only minima are taken per node, so a node with
    very many edges is no problem, and the graph turns into stars in few rounds.
    """
    def state(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = materialise(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .filter("a > b").distinct(), "edges")
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .filter("a > b").distinct())
        large = materialise(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialise(small.union(least.select("a", "m")).filter("a > b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
