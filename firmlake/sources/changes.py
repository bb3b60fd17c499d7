"""Snapshots kept as changes only.

Publishers repeat nearly all rows in every snapshot.  The store holds a row once, with
the number of copies that came or went from one snapshot to the next, and gives back
any snapshot in full.  Each addition writes only what differs from the last stored
snapshot, to a new version folder that becomes visible when it is complete.

Columns with a leading underscore describe the download, not the row.  Rows are equal
if all other columns are, NULL being equal to NULL but not to empty text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.session import materialize, small
from firmlake.sources.publish import Publication, published_versions, read_published

SNAPSHOT = ["_source", "_snapshot_id"]
INDEX_SCHEMA = "_source string, _snapshot_id string, retrieved_at timestamp_ntz, seq int"


def publisher_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if not c.startswith("_")]


def stored_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored snapshot, numbered by ``seq`` within its source in order of retrieval."""
    if not published_versions(spark, base):
        return spark.createDataFrame([], INDEX_SCHEMA)
    return read_published(spark, base, "snapshots")


def stored_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every change: a row, the snapshot ``_seq`` it came or went with, and by how many ``_copies``.

    A column that only some snapshots have is NULL in the others.
    """
    parts = [spark.read.parquet(f"{base}/{v}/changes") for v in published_versions(spark, base)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def add_snapshots(rows: DataFrame, base: str) -> int:
    """Store the snapshots in ``rows`` that the store lacks; returns how many.

    New snapshots must be later than the stored ones of their source, as changes are
    kept from one to the next; an earlier one raises ``ValueError`` and nothing is stored.
    """
    spark = rows.sparkSession
    known = stored_snapshots(spark, base)
    found = rows.groupBy(*SNAPSHOT).agg(F.max("_retrieved_at").cast("timestamp_ntz").alias("retrieved_at"))
    new = found.join(known, SNAPSHOT, "left_anti")
    newest = known.groupBy("_source").agg(
        F.max("seq").alias("_stored"), F.max(F.struct("retrieved_at", "_snapshot_id")).alias("_newest")
    )
    order = Window.partitionBy("_source").orderBy("retrieved_at", "_snapshot_id")
    new = materialize(
        new.join(newest, "_source", "left")
        .withColumn("_late", F.coalesce(F.struct("retrieved_at", "_snapshot_id") < F.col("_newest"), F.lit(False)))
        .withColumn("_stored", F.coalesce("_stored", F.lit(0)))
        .withColumn("seq", (F.col("_stored") + F.row_number().over(order)).cast("int"))
        .withColumn("_last", F.max("seq").over(Window.partitionBy("_source")))
    )
    late = new.where("_late").first()
    if late:
        raise ValueError(f"{late['_source']} {late['_snapshot_id']} is earlier than a stored snapshot")
    count = new.count()
    if not count and published_versions(spark, base):
        return 0

    # Each row counts for its snapshot and against the next one, so equal rows of neighbours cancel out.
    numbered = rows.join(small(new.select(*SNAPSHOT, "seq", "_last")), SNAPSHOT)
    steps = F.array(
        F.struct(F.col("seq").alias("_seq"), F.lit(1).cast("bigint").alias("_copies")),
        F.struct((F.col("seq") + 1).alias("_seq"), F.lit(-1).cast("bigint").alias("_copies")),
    )
    content = publisher_columns(rows)
    changes = numbered.select("_source", "_last", *content, F.inline(steps)).where("_seq <= _last").drop("_last")
    if published_versions(spark, base):
        before = known.join(small(newest.select("_source", F.col("_stored").alias("seq"))), ["_source", "seq"])
        before = before.join(small(new.select("_source").distinct()), "_source", "left_semi")
        gone = restored_counts(spark, base, before).select(
            "_source", *publisher_columns(stored_changes(spark, base)), (F.col("_seq") + 1).alias("_seq"), (-F.col("_copies")).alias("_copies")
        )
        changes = changes.unionByName(gone, allowMissingColumns=True)
    keys = [c for c in changes.columns if c != "_copies"]
    changes = changes.groupBy(*keys).agg(F.sum("_copies").alias("_copies")).where("_copies != 0")

    version = Publication(spark, base)
    version.write("changes", changes)
    version.write("snapshots", known.unionByName(new.select(known.columns)))
    version.release()
    return count


def restored_counts(spark: SparkSession, base: str, snapshots: DataFrame | None = None) -> DataFrame:
    """The different rows of stored snapshots (all, or those in ``snapshots``), each with its number of ``_copies``."""
    wanted = stored_snapshots(spark, base) if snapshots is None else snapshots
    # One row per source, with an entry per snapshot.
    wanted = wanted.groupBy("_source").agg(F.collect_list(F.struct(F.col("seq").alias("_seq"), "_snapshot_id")).alias("_wanted"))
    changes = stored_changes(spark, base)
    content = publisher_columns(changes)
    # A row's changes: at most one per snapshot.
    history = Window.partitionBy("_source", *content).orderBy("_seq")
    spans = changes.select(
        "_source", *content, F.sum("_copies").over(history).alias("_copies"),
        F.col("_seq").alias("_from"), F.lead("_seq").over(history).alias("_until"),
    ).where("_copies > 0")
    held = F.filter("_wanted", lambda s: (s["_seq"] >= F.col("_from")) & F.coalesce(s["_seq"] < F.col("_until"), F.lit(True)))
    return spans.join(small(wanted), "_source").select("_source", *content, "_copies", F.inline(held))


def restore(spark: SparkSession, base: str, source: str, snapshot_id: str) -> DataFrame:
    """One snapshot as it was published, repeated rows included; no rows if it is not stored."""
    one = stored_snapshots(spark, base).where((F.col("_source") == source) & (F.col("_snapshot_id") == snapshot_id))
    rows = restored_counts(spark, base, one)
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies")))
    return rows.withColumn("_copy", copies).select(publisher_columns(rows))


def check_store(rows: DataFrame, base: str) -> DataFrame:
    """Compare every snapshot in ``rows`` with what the store gives back; raises ``ValueError`` on any difference.

    Returns one row per snapshot: its rows, how many are kept from the preceding
    snapshot, added and removed, and how many were restored.
    """
    spark = rows.sparkSession
    index = stored_snapshots(spark, base)
    changes = stored_changes(spark, base)
    content = publisher_columns(changes)
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    original = rows.select(*SNAPSHOT, *publisher_columns(rows), one.alias("_original"), zero.alias("_restored"))
    asked = index.join(small(rows.select(SNAPSHOT).distinct()), SNAPSHOT, "left_semi")
    restored = restored_counts(spark, base, asked).select(*SNAPSHOT, *content, zero.alias("_original"), F.col("_copies").alias("_restored"))
    both = original.unionByName(restored, allowMissingColumns=True).groupBy(*SNAPSHOT, *content)
    both = both.agg(F.sum("_original").alias("_original"), F.sum("_restored").alias("_restored"))
    counts = materialize(both.groupBy(*SNAPSHOT).agg(
        F.sum("_original").alias("n_rows"), F.sum("_restored").alias("n_restored"),
        F.count_if(F.col("_original") != F.col("_restored")).alias("_different"),
    ))
    wrong = counts.where("_different > 0").first()
    if wrong:
        raise ValueError(f"{wrong['_source']} {wrong['_snapshot_id']}: {wrong['_different']} different rows are not restored as they were")

    moved = changes.groupBy("_source", F.col("_seq").alias("seq")).agg(
        F.sum(F.greatest("_copies", zero)).alias("n_added"), F.sum(F.greatest(-F.col("_copies"), zero)).alias("n_removed")
    )
    previous = F.lag("_snapshot_id").over(Window.partitionBy("_source").orderBy("seq"))
    index = index.withColumn("previous_snapshot_id", previous).join(moved, ["_source", "seq"], "left")
    added = F.coalesce("n_added", zero)
    return index.join(counts, SNAPSHOT).select(
        F.col("_source").alias("source"),
        F.col("_snapshot_id").alias("snapshot_id"),
        "previous_snapshot_id",
        "n_rows",
        (F.col("n_rows") - added).alias("n_kept"),
        added.alias("n_added"),
        F.coalesce("n_removed", zero).alias("n_removed"),
        "n_restored",
    )
