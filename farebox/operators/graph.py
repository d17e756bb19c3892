"""Connected components of a graph given as a table of edges.

Every round links each node's neighbours to its smallest neighbour, first the
larger ones and then the smaller ones. Paths halve in length again and again, so a
chain settles in a number of rounds that grows with the logarithm of its length.
Both steps are joins against a minimum per node with a partial aggregate, so a node
with very many neighbours is never collected. Each round is written to the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of an edge: the smallest node that it is
    linked to, directly or through others. Edges with a null end are ignored."""
    from farebox.session import checkpoint_dir

    checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
    nodes = pairs.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = _ordered(pairs).checkpoint()
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = _ordered(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a")
        new = _ordered(near.select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .unionByName(least.select("a", F.col("m").alias("b")))).checkpoint()
        before, state, links = state, _fingerprint(new), new
        if state == before:
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(roots).unionByName(nodes).groupBy("node").agg(F.min("component").alias("component"))


def connected_components(edges: DataFrame, node: str, label: str) -> DataFrame:
    """``(node, component)`` for ids that are linked through shared labels. Each label
    ties its ids to its smallest one, so the number of links is that of the edges."""
    first = edges.groupBy(label).agg(F.min(node).alias("_first"))
    ties = edges.join(first, label).select(node, "_first")
    return components(ties, node, "_first").withColumnRenamed("node", node)


def _fingerprint(pairs: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    value = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(pairs.agg(F.count("*"), F.sum(value)).first())


def _ordered(pairs: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller end, without loops."""
    return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
