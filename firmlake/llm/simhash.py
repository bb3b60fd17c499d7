"""SimHash near-duplicate groups through an inverted index over fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.common import as_bytes, partitions, saved, whole_groups
from firmlake.llm.components import connected_components, local_roots

SEED = 42
#: Posting lists above this length are indexed again by further bytes before pairs are tallied.
LONG_LIST = 2048


def fingerprint(text: bytes, words: int) -> int:
    """64-bit SimHash of the shingles of ``words`` words, A-Z in lower case; 0 without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-words]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[words - 1 :] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i : i + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fp): fingerprints of whole texts as signed longs; null texts have no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, words) for t in as_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fp long")


def byte_masks(max_bits: int) -> list[int]:
    """Masks over byte positions such that two fingerprints within ``max_bits`` agree under at least one.

    The eight positions form ``max_bits + 2`` groups.  Differing bits touch at
    most ``max_bits`` of them, so two whole groups agree; each mask keeps two.
    """
    groups = np.array_split(np.arange(8), max_bits + 2)
    return [sum(0xFF << (8 * int(p)) for g in pair for p in g) for pair in combinations(groups, 2)]


def near_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) with equal keys, sorted by key, whose fingerprints differ in at most ``max_bits`` bits.

    Per pair the equal byte positions are counted first; only pairs with the
    guaranteed ``8 - max_bits`` matches are verified bit by bit.
    """
    out = [(np.zeros(0, np.int64),) * 2]
    rows = np.arange(len(keys))
    step = 0
    while True:
        step += 1
        rows = rows[: np.searchsorted(rows, len(keys) - step)]
        rows = rows[keys[rows] == keys[rows + step]]
        if not len(rows):
            return tuple(np.concatenate(x) for x in zip(*out))
        for i in range(0, len(rows), 1 << 18):
            part = rows[i : i + (1 << 18)]
            differ = prints[part] ^ prints[part + step]
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            part, differ = part[shared >= 8 - max_bits], differ[shared >= 8 - max_bits]
            part = part[np.bitwise_count(differ) <= max_bits]
            out.append((part, part + step))


def link_lists(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked rows of all posting lists; long lists are split by six agreeing bytes instead."""
    edges = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1, append=keys[-1:] + 1))
    long = np.repeat(np.diff(edges) > LONG_LIST, np.diff(edges))
    short = np.flatnonzero(~long)
    i, j = near_pairs(keys[short], prints[short], max_bits)
    yield short[i], short[j]
    rest = np.flatnonzero(long)
    if len(rest):
        for kept in combinations(range(8), 8 - max_bits):
            finer = prints[rest] & np.uint64(sum(0xFF << (8 * p) for p in kept))
            order = np.lexsort((finer, keys[rest]))
            at = rest[order]
            new = np.concatenate([[True], (np.diff(finer[order]) != 0) | (np.diff(keys[at]) != 0)])
            i, j = near_pairs(np.cumsum(new), prints[at], max_bits)
            yield at[i], at[j]


def simhash_groups(docs: DataFrame, words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document.

    Documents link if their fingerprints differ in at most ``max_bits`` (up to
    6) bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Equal fingerprints are one node of the graph, so thousands of copies cost no
    more than one.  Null and empty texts have fingerprint zero.  Repeated rows
    are kept; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    prints = saved(fingerprints(docs, words), "fingerprints")
    nodes = saved(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "nodes")
    postings = nodes.select(
        F.explode(
            F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(m - (1 << 64) * (m >> 63))) for i, m in enumerate(byte_masks(max_bits))])
        ).alias("key"),
        "fp",
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "key", 200_000):
            fps = t.column("fp").to_numpy().view(np.uint64)
            ids, node = np.unique(fps, return_inverse=True)
            found = list(link_lists(t.column("key").to_numpy(), fps, max_bits))
            a, b = (np.concatenate(x) for x in zip(*found))
            root = local_roots(len(ids), node[a], node[b])
            moved = np.flatnonzero(root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[moved].view(np.int64)), pa.array(ids[root[moved]].view(np.int64))], ["a", "b"]
            )

    n = partitions(spark)
    links = postings.repartition(n, "key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
    groups = connected_components(links).withColumnRenamed("id", "fp")
    named = nodes.join(groups, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(named.join(first, "component").select("fp", "component_id"), "groups")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
