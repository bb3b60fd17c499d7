"""Near-duplicate vectors by random-hyperplane hashing with exact cosine checks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlake.llm.common import partitions, saved, whole_groups
from firmlake.llm.components import connected_components, local_roots

#: Rows of a bucket that one task compares with as many others.
BLOCK = 2048


def table_shape(rows: int, cosine: float, miss: float) -> tuple[int, int]:
    """(bits, tables) so that a pair at ``cosine`` shares no bucket with a chance below ``miss``."""
    bits = min(24, max(6, math.ceil(math.log2(max(rows, 1) / 100))))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - together))


def link_vectors(vectors: DataFrame, cosine: float = 0.95, miss: float = 1e-7) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, embedding).

    Two vectors link if their cosine in double precision is at least ``cosine``.
    Vectors that are null, zero, of another length, or hold null or non-finite
    components link with nothing.  ``n_links`` counts the other linked vectors,
    ``component_id`` is the smallest ``vec_id`` reachable, ``kept`` marks it.

    Equal vectors are compared once.  Sign codes against random hyperplanes fill
    several hash tables; pairs sharing a bucket are verified exactly and counted
    in the first table that holds them.  Buckets above ``BLOCK`` rows are cut
    into blocks whose pairs go to different tasks.
    """
    spark = vectors.sparkSession
    v = F.col("embedding")
    usable = F.size(v) > 0
    usable &= F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(v, lambda x: x != 0)
    same = vectors.select(
        "vec_id", F.when(usable, v).alias("embedding"), F.xxhash64(v).alias("h1"), F.xxhash64(F.lit(1), v).alias("h2")
    )
    unique = same.where("embedding is not null").groupBy("h1", "h2")
    unique = unique.agg(F.min("vec_id").alias("id"), F.count("*").alias("n"), F.any_value("embedding").alias("v"))
    unique = saved(unique, "vectors")
    bits, tables = table_shape(unique.count(), cosine, miss)
    # Vectors travel once per table: in the width they came in, and scaled to unit length only where compared.
    width = np.float32 if unique.schema["v"].dataType.elementType == T.FloatType() else np.float64

    def unit(x: np.ndarray) -> np.ndarray:
        x = x / np.abs(x).max(-1, keepdims=True)
        return x / np.sqrt((x * x).sum(-1, keepdims=True))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = [np.asarray(x, np.float64) for x in batch.column("v").to_pylist()]
            codes = []
            for x in rows:
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng(len(x)).normal(size=(len(x), bits * tables))
                signs = (unit(x) @ planes[len(x)] > 0).reshape(tables, bits)
                codes.append((signs @ (1 << np.arange(bits))).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("n"),
                    pa.array([x.astype(width).tobytes() for x in rows], pa.binary()),
                    pa.array([c.tolist() for c in codes], pa.list_(pa.int32())),
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                ],
                ["id", "n", "v", "codes", "packed"],
            )

    coded = saved(unique.select("id", "n", "v").mapInArrow(encode, "id long, n long, v binary, codes array<int>, packed binary"), "codes")
    rows = coded.select("id", "n", "v", "packed", F.posexplode("codes").alias("t", "code")).withColumn("size", F.length("v"))
    bucket = ["t", "code", "size"]
    large = saved(
        coded.select(F.posexplode("codes").alias("t", "code"), F.length("v").alias("size"))
        .groupBy(bucket)
        .count()
        .where(F.col("count") > BLOCK)
        .select(*bucket, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")),
        "large-buckets",
    )
    rows = rows.join(large, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    key = F.xxhash64(*bucket, F.least("block", "other"), F.greatest("block", "other"))
    # Only the codes of earlier tables tell whether a pair was counted there.
    earlier = F.substring("packed", F.lit(1), F.col("t") * 4).alias("earlier")
    rows = rows.select(key.alias("key"), "id", "n", "v", earlier, "t", "block", (F.col("block") == F.col("other")).alias("own"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches, "key"):
            keys = t.column("key").to_numpy()
            ids, n = t.column("id").to_numpy(), t.column("n").to_numpy()
            packed, block = t.column("v").to_pylist(), t.column("block").to_numpy()
            own = t.column("own").to_numpy(zero_copy_only=False)
            level = t.column("t").to_numpy()
            earlier = t.column("earlier").to_pylist()
            edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
            found = [(np.zeros(0, np.int64),) * 2]
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a < 2:
                    continue
                x = unit(np.frombuffer(b"".join(packed[a:b]), width).reshape(b - a, -1).astype(np.float64))
                codes = np.frombuffer(b"".join(earlier[a:b]), np.int32).reshape(b - a, level[a])
                for i in range(0, b - a, 1024):
                    left, right = np.nonzero(x[i : i + 1024] @ x.T >= cosine)
                    left += i
                    ok = left < right
                    left, right = left[ok], right[ok]
                    counted = (codes[left] == codes[right]).any(1)
                    left, right = left + a, right + a
                    ok = (own[left] | (block[left] != block[right])) & ~counted
                    found.append((left[ok], right[ok]))
            left, right = (np.concatenate(x) for x in zip(*found))
            if not len(left):
                continue
            nodes, at = np.unique(ids, return_inverse=True)
            links = np.bincount(at[left], n[right], len(nodes)) + np.bincount(at[right], n[left], len(nodes))
            root = local_roots(len(nodes), at[left], at[right])
            hit = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[hit]), pa.array(nodes[root[hit]]), pa.array(links[hit].astype(np.int64))],
                ["a", "b", "links"],
            )

    pairs = rows.repartition(partitions(spark), "key").sortWithinPartitions("key")
    links = saved(pairs.mapInArrow(compare, "a long, b long, links long"), "vector-links")
    groups = connected_components(links)
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = groups.join(smallest, "component").select("id", "component_id")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    named = unique.select("h1", "h2", "id", "n").join(counts, "id", "left").join(groups, "id", "left")
    named = saved(
        named.select(
            "h1",
            "h2",
            (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        ),
        "vector-groups",
    )
    alone = F.col("embedding").isNull()
    joined = same.join(named, ["h1", "h2"], "left")
    return joined.select(
        "vec_id",
        F.when(alone, F.lit(0)).otherwise(F.col("n_links")).cast("long").alias("n_links"),
        F.when(alone, F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
