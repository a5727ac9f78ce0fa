"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerlens.llm.storage import stored


def join_rows(least: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of rows i[k] and j[k] for each k; ``least`` holds each row's smallest row in its group."""
    while True:
        a, b = least[i], least[j]
        apart = a != b
        if not apart.any():
            return
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least[least] != least).any():
            least[:] = least[least]


def _towards_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and itself.

    With ``larger_only`` the neighbours above the node are pointed there,
    otherwise the node itself and its neighbours below it.
    """
    if larger_only:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return (around.where("b > a").join(least, "a")
                .select(F.col("b"), F.col("least").alias("a")).where("a < b").distinct())
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    moved = edges.join(least, "b")
    return (moved.select(F.col("a").alias("b"), F.col("least").alias("a")).where("a < b")
            .union(least.select("b", F.col("least").alias("a"))).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component``, the smallest node it is connected with.

    ``links`` has integer columns ``a`` and ``b``; rows with a null are left
    out, repeated links and links of a node with itself change nothing.  Only
    linked nodes are returned, so an empty table gives an empty table.

    Links are rewritten until each node points straight at its component's
    smallest node, which takes about as many rounds as the logarithm of the
    longest path.  The smallest neighbour is found by partial aggregation; all links of
    one node then pass through one task of a join, as a stream of pairs of numbers.
    """
    edges = (links.where("a is not null and b is not null and a != b")
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    edges = stored(edges.select("b", "a"), "links")
    before = None
    while True:
        shape = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                          F.sum(F.xxhash64("b", "a").cast("decimal(38,0)"))).first()
        if shape == before or shape[0] == 0:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
                edges.select(F.col("a").alias("node"), F.col("a").alias("component"))).distinct()
        before = shape
        edges = stored(_towards_minimum(_towards_minimum(edges, larger_only=True), larger_only=False), "links")
