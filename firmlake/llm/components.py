"""Connected components: a vectorised forest inside a task, and joins across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import saved


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable node for each of ``n`` nodes under the links a-b."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_links = low != high
        if not open_links.any():
            break
        a, b, low, high = a[open_links], b[open_links], low[open_links], high[open_links]
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links ``a``-``b``; equal components have equal numbers.

    Each round, every node adopts the neighbour that comes first in a random
    order, and links are drawn anew between the adopted nodes.  The random order
    keeps chains short, so the number of rounds is logarithmic.  A node's
    neighbours are only aggregated, never gathered.
    """

    def order(c):
        return F.struct(F.xxhash64(c).alias("h"), F.col(c).alias("v"))

    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    labels = None
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        up = both.groupBy(F.col("a").alias("id")).agg(F.min(order("b")).alias("m"))
        up = saved(up.select("id", F.least(order("id"), "m")["v"].alias("up")), "adopted")
        if labels is None:
            labels = up.select("id", F.col("up").alias("component"))
        else:
            moved = labels.join(up.withColumnRenamed("id", "component"), "component", "left")
            labels = saved(moved.select("id", F.coalesce("up", "component").alias("component")), "labels")
        ends = links.join(up.select(F.col("id").alias("a"), F.col("up").alias("x")), "a")
        ends = ends.join(up.select(F.col("id").alias("b"), F.col("up").alias("y")), "b")
        links = saved(
            ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return labels
