"""Shards of equal bytes from a k-d tree over document metadata, in DataFrame operations only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.common import saved, with_rank

DIMENSIONS = ("by_size", "by_id", "by_text")
BINS = 1 << 16


@dataclass
class Node:
    """A cell of the tree: its key range in each dimension, its bytes, and the shards it is to fill.

    Inner nodes are cut at ``key <= cut`` of one dimension.
    """

    first: int
    shards: int
    bounds: dict[str, tuple[int, int]]
    bytes: int
    dimension: str = ""
    cut: int = 0
    left: Node | None = None
    right: Node | None = None

    def shard(self) -> Column:
        if self.left is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) <= self.cut, self.left.shard()).otherwise(self.right.shard())

    def split(self, cut: int, left_bytes: int) -> None:
        low, high = self.bounds[self.dimension]
        half = self.shards // 2
        self.cut = cut
        self.left = Node(self.first, half, self.bounds | {self.dimension: (low, cut)}, left_bytes)
        self.right = Node(
            self.first + half,
            self.shards - half,
            self.bounds | {self.dimension: (cut + 1, high)},
            self.bytes - left_bytes,
        )


def metadata(docs: DataFrame, overhead: int = 16) -> DataFrame:
    """Size, checksum and the three tree dimensions of each document.

    Sizes and checksums get bits of a hash of the id below them, so that copies
    of one text still differ and can be parted.
    """
    tie = F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + overhead
    text_crc32 = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    rows = docs.select("doc_id", size.alias("size"), text_crc32.alias("text_crc32"))
    return rows.select(
        "*",
        F.shiftleft("size", 30).bitwiseOR(tie).alias("by_size"),
        F.coalesce("doc_id", F.lit(0)).cast("long").alias("by_id"),
        F.shiftleft("text_crc32", 30).bitwiseOR(tie).alias("by_text"),
    )


def _cut_nodes(rows: DataFrame, root: Node, nodes: list[Node]) -> None:
    """Cut every node at the weighted median of its widest dimension (shares follow the shards on each side).

    All nodes are searched together.  Each pass sums the bytes of ``BINS`` equal
    ranges of keys per node and goes on in the range that holds the median,
    until one row or one key is left there.  One row per node reaches the driver.
    """
    of_node = root.shard()
    search = {}
    for node in nodes:
        width = {d: (hi - lo) / max(root.bounds[d][1] - root.bounds[d][0], 1) for d, (lo, hi) in node.bounds.items()}
        node.dimension = max(DIMENSIONS, key=width.__getitem__)
        search[node.first] = (node, *node.bounds[node.dimension], 0)
    while search:
        key, low, step, rest = (F.lit(None) for _ in range(4))
        for first, (node, lo, hi, before) in search.items():
            here = F.col("node") == first
            key = F.when(here & F.col(node.dimension).between(lo, hi), F.col(node.dimension)).otherwise(key)
            low = F.when(here, F.lit(lo).cast("long")).otherwise(low)
            step = F.when(here, F.lit((hi - lo) // BINS + 1).cast("long")).otherwise(step)
            rest = F.when(here, F.lit(node.bytes * (node.shards // 2) / node.shards - before)).otherwise(rest)
        part = rows.withColumn("node", of_node)
        part = part.select("node", "size", key.alias("key"), low.alias("low"), step.alias("step"))
        part = part.where("key is not null").groupBy("node", F.expr("(key - low) div step").alias("bin"))
        sums = part.agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("key").alias("last"))
        until = Window.partitionBy("node").orderBy("bin")
        sums = sums.withColumn("until", F.sum("bytes").over(until)).withColumn("rest", rest)
        median = sums.where("until >= rest and until - bytes < rest or until = bytes and rest <= 0").collect()
        found = {r.node: r for r in median}
        for first, (node, lo, hi, before) in list(search.items()):
            r = found.get(first)
            if r is None:  # no rows
                node.split(lo, before)
                del search[first]
                continue
            step = (hi - lo) // BINS + 1
            start, left = lo + r.bin * step, before + r.until - r.bytes
            if r.n > 1 and step > 1:
                search[first] = (node, start, min(start + step - 1, hi), left)
            else:
                nearer = r.until - r.rest <= r.rest - (r.until - r.bytes)
                node.split(r["last"] if nearer else start - 1, left + r.bytes * nearer)
                del search[first]


def kd_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): documents in ``shards`` shards of nearly equal bytes.

    The tree is cut at weighted medians along the widest of size, id and text
    checksum until each leaf holds one shard's share.  ``slot`` numbers a
    shard's rows from 0.  Null texts have no bytes besides the overhead.
    Repeated rows are kept; with fewer rows than shards some stay empty.
    """
    rows = saved(metadata(docs), "metadata")
    ends = rows.agg(F.sum("size").alias("bytes"), *[f(d).alias(f.__name__ + d) for d in DIMENSIONS for f in (F.min, F.max)])
    ends = ends.first()
    root = Node(0, shards, {d: (ends["min" + d] or 0, ends["max" + d] or 0) for d in DIMENSIONS}, ends.bytes or 0)
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        _cut_nodes(rows, root, level)
        level = [side for n in level for side in (n.left, n.right)]
    placed = saved(rows.select("doc_id", "size", "text_crc32", root.shard().alias("shard")), "shards")
    return with_rank(placed, ["shard"], ["doc_id"], "slot")
