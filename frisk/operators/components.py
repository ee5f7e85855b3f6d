"""Connected components of a link table, by alternating large-star and small-star steps.

Each step hangs nodes on the smallest node that they know of.  A step is an aggregation (partial sums on the map
side) and an equi-join that adaptive execution can split, so a node with millions of links is no bottleneck.  The
number of steps grows with the logarithm of the component sizes, for sorted chains too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frisk.session import stored


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step on edges ``a > b``: the larger (or the smaller) neighbours of each node move to its minimum."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(lowest, "u")
    if larger:
        out = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        out = moved.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    ``a`` and ``b`` are columns of one type that has an order, such as numbers or strings; direction, repeats and self-links do not matter, rows with a null are left
    out.  An empty table gives an empty result.  Runs jobs right away.
    """
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).select(
        F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = stored(edges, "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = stored(_hang(_hang(edges, larger=True), larger=False), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
