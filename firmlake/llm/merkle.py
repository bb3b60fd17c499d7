"""A manifest of a document table as a forest of hash trees, with a proof for every row.

A document's place among its group's leaves is a rank query: bitmaps hold the ids of
each group in words of 64, and a directory holds how many lie before each word.  Nodes
then meet in slot arrays keyed by their place, several tree levels at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.llm.common import partitions, saved

#: Tree levels that one slot array covers.
LEVELS = 6
NODES = "g string, slot long, n long, hash string"
MEMBER = "struct<at int, hash string, doc_id long, presented string>"


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row: each value as its UTF-8 byte count, a colon and the value; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def running_total(df: DataFrame, order: list[str], weight: Column, name: str) -> DataFrame:
    """Add the total ``weight`` of all rows before each in ``order``, from totals of ranges of the rows."""
    ranges = df.repartitionByRange(partitions(df.sparkSession), *order).withColumn("_range", F.spark_partition_id())
    ranges = saved(ranges, "ranges")
    # One row per range.
    totals = ranges.groupBy("_range").agg(F.sum(weight).alias("_total"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    counted = ranges.withColumn("_within", F.coalesce(F.sum(weight).over(within), F.lit(0))).join(totals, "_range")
    return counted.withColumn(name, F.col("_before") + F.col("_within")).drop("_range", "_before", "_within")


def leaf_slots(leaves: DataFrame) -> DataFrame:
    """Add ``slot``, the place of each leaf within its group ``g`` by ``doc_id``, and the group's size ``n``.

    ``leaves`` must be a written table.  A word of the bitmap covers 64 ids; a
    leaf's slot is the number of leaves before its word and of set bits below
    its own.  Words in which an id repeats, and rows without an id, cannot be told apart by bits:
    only their leaves are put in order, by id and hash.
    """
    # Null ids share a word that sorts before all others.
    word = F.coalesce(F.shiftright("doc_id", 6), F.lit(-(1 << 62)))
    leaves = leaves.withColumn("word", word)
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    words = leaves.groupBy("g", "word").agg(F.bit_or(bit).alias("bits"), F.count("*").alias("held"))
    words = saved(running_total(words, ["g", "word"], F.col("held"), "before"), "id-bitmaps")
    groups = words.groupBy("g").agg(F.min("before").alias("first"), F.sum("held").alias("n"))
    below = F.bit_count(F.expr("bits & ~shiftleft(-1L, cast(doc_id & 63 as int))"))
    crowded = F.coalesce(F.bit_count("bits") < F.col("held"), F.lit(True))
    placed = leaves.join(words, ["g", "word"]).join(groups, "g").withColumn("crowded", crowded)
    placed = placed.withColumn("slot", F.col("before") - F.col("first") + F.when(~F.col("crowded"), below).otherwise(0))
    placed = saved(placed.select(*leaves.columns, "n", "slot", "crowded"), "leaf-slots")
    rest = placed.where("crowded")
    if rest.isEmpty():
        return placed
    rest = saved(running_total(rest, ["g", "word", "doc_id", "hash", "row"], F.lit(1), "at"), "repeated-ids")
    start = rest.groupBy("g", "word").agg(F.min("at").alias("start"))
    rest = rest.join(start, ["g", "word"]).withColumn("slot", F.col("slot") + F.col("at") - F.col("start"))
    return placed.where("not crowded").unionByName(rest.select(placed.columns))


def levels_above(nodes: list[str], total: int) -> list[list[str]]:
    """``nodes`` and the levels above them, until the group's ``total`` nodes are one or the slot array is used up."""
    levels = [nodes]
    while total > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
        total = -(-total // 2)
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """The sibling of node ``at`` on each level below the last: its side, ``<`` or ``>``, and hash; empty if it has none."""
    path = []
    for level in levels[:-1]:
        other = at ^ 1
        path.append(("<" if other < at else ">") + level[other] if other < len(level) else "")
        at >>= 1
    return path


def fold(leaf: str, path: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for s in path:
        leaf = digest(s[1:] + leaf if s.startswith("<") else leaf + s[1:])
    return leaf


def slot_arrays(nodes: DataFrame) -> DataFrame:
    """(g, slot, n, members): nodes with neighbouring slots as one row, whose ``slot`` is that of the node above them."""
    own = [F.col(c) if c in nodes.columns else F.lit(None) for c in ("doc_id", "presented")]
    at = F.col("slot").bitwiseAND((1 << LEVELS) - 1)
    member = F.struct(at.alias("at"), "hash", own[0].alias("doc_id"), own[1].alias("presented")).cast(MEMBER)
    grouped = nodes.groupBy("g", F.shiftright("slot", LEVELS).alias("slot"), "n")
    return saved(grouped.agg(F.collect_list(member).alias("members")), "slot-arrays")


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[dict, list[dict], list[list[str]]]]:
    """Each slot array with its members in order and the levels above them."""
    for at in range(0, batch.num_rows, 500):
        for row in batch.slice(at, 500).to_pylist():
            members = sorted(row["members"], key=lambda m: m["at"])
            yield row, members, levels_above([m["hash"] for m in members], row["n"])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Reduce every group to one node; returns the slot arrays from the leaves up, and the last nodes."""
    schema = pa.schema([("g", pa.string()), ("slot", pa.int64()), ("n", pa.int64()), ("hash", pa.string())])

    def above(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(
                ((r["g"], r["slot"], -(-r["n"] // (1 << LEVELS)), levels[-1][0]) for r, _, levels in _rows(batch)), schema
            )

    arrays = []
    while True:
        arrays.append(slot_arrays(nodes))
        nodes = saved(arrays[-1].mapInArrow(above, NODES), "nodes")
        if nodes.where("n > 1").isEmpty():
            return arrays, nodes


def paths_below(arrays: DataFrame, paths: DataFrame) -> DataFrame:
    """(g, slot, subroot, path) of all members, from the ``paths`` of the nodes above them."""
    schema = pa.schema([("g", pa.string()), ("slot", pa.int64()), ("subroot", pa.string()), ("path", pa.list_(pa.string()))])

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (
                (r["g"], (r["slot"] << LEVELS) + i, r["subroot"], siblings(levels, i) + r["path"])
                for r, members, levels in _rows(batch)
                for i in range(len(members))
            )
            yield from _batches(found, schema)

    joined = arrays.join(paths, ["g", "slot"])
    return saved(joined.mapInArrow(down, "g string, slot long, subroot string, path array<string>"), "paths")


def dataset_manifest(leaves: DataFrame) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for each row of ``leaves``.

    ``leaves`` has ``doc_id``, the group ``lang``, the hash ``leaf`` (see
    :func:`leaf_hash`) and ``presented``, the hash that someone now gives for the same
    row.  Within a group, leaves go by ascending id; two neighbours become the
    hash of their concatenated hex digests, a last one alone its own hash, until one
    ``subroot`` is left.  Groups, null first, lead to ``root`` in the same way.
    ``folded_root`` is what ``presented`` and the siblings on the way up give;
    ``verified`` says whether that is the root.

    Rows without an id come first; they, and rows that repeat an id, go by their
    hash, and equal rows are leaves of their own.  An empty table gives no rows.
    """
    spark = leaves.sparkSession
    # Null sorts before every other group.
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    rows = leaves.select("doc_id", group.alias("g"), F.col("leaf").alias("hash"), "presented", F.monotonically_increasing_id().alias("row"))
    arrays, subroots = grow(leaf_slots(saved(rows, "leaves")))
    ordered = saved(running_total(subroots, ["g"], F.lit(1), "at"), "subroots")
    top = ordered.select(F.lit("").alias("g"), F.col("at").alias("slot"), F.lit(ordered.count()).cast("long").alias("n"), "hash")
    top_arrays, last = grow(top)
    found = last.first()
    root = found["hash"] if found else None
    paths = spark.createDataFrame([("", 0, None, [])], "g string, slot long, subroot string, path array<string>")
    for level in reversed(top_arrays):
        paths = paths_below(level, paths)
    paths = paths.select(F.col("slot").alias("at"), "path").join(ordered, "at").select("g", "slot", F.col("hash").alias("subroot"), "path")
    for level in reversed(arrays[1:]):
        paths = paths_below(level, paths)
    names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    schema = pa.schema([(c, pa.int64() if c == "doc_id" else pa.string()) for c in names])

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _batches(proofs(batch), schema)

    def proofs(batch: pa.RecordBatch) -> Iterator[tuple]:
        for r, members, levels in _rows(batch):
            for i, m in enumerate(members):
                path = siblings(levels, i) + r["path"]
                proof = digest("".join(s[1:] for s in path))
                yield m["doc_id"], m["hash"], r["subroot"], root, proof, fold(m["presented"], path)

    proven = arrays[0].join(paths, ["g", "slot"]).mapInArrow(prove, ", ".join(f"{f.name} {'long' if f.name == 'doc_id' else 'string'}" for f in schema))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
