"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b): component is the smallest node reachable.

    Alternates two steps until nothing changes: all larger neighbours of a node are linked to
    its smallest neighbour, then all smaller ones are.  That takes a number of rounds that is
    logarithmic in the number of nodes and never gathers the neighbours of a node: smallest
    neighbours are found by partial aggregation, and links change row by row.
    """
    def hang(edges: DataFrame, ends: DataFrame) -> DataFrame:
        """``ends`` (u, v): v goes from u to the smallest node next to u."""
        least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("at"), F.least("u", "m").alias("m"))
        return ends.join(least, ends["u"] == least["at"]).select(F.col("v").alias("a"), F.col("m").alias("b"))

    def tidy(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(tidy(links), "links")
    was, now = None, state(edges)
    while now != was and now[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = tidy(hang(both, both.where("v > u")))
        down = large.select(F.col("a").alias("u"), F.col("b").alias("v"))
        edges = saved(tidy(hang(down, down.union(down.select("u", F.col("u").alias("v"))))), "links")
        was, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
