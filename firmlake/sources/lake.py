"""The lake: raw tables by name, and converted snapshots behind a versioned index."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from firmlake.sources.publish import read_latest

#: One row per snapshot: the folder with its kept rows (null if it has none), and
#: whether its file had every column that the derived tables need.
INDEX = "source string, snapshot_id string, folder string, n_rows long, is_complete boolean"
LINEAGE = (
    "_source string, _snapshot_id string, _sha256 string, _retrieved_at timestamp_ntz, _cutoff_date date, _source_row long"
)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``: ``{root}/{name}.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections push down to the scan.

    The scan splits at Parquet row groups, so a lake written with row groups of
    ``spark.sql.files.maxPartitionBytes`` or less reads with one task per row
    group.
    """
    return spark.read.parquet(table_path(root, name))


def lake_index(spark: SparkSession, lake_root: str) -> DataFrame:
    """The newest index of converted snapshots."""
    return read_latest(spark, f"{lake_root}/index", spark.createDataFrame([], INDEX))


class Lake:
    """Converted snapshots as they are now.

    The index is read once.  Conversions write new folders and then a new index, so
    a reader that has started keeps its rows to the end, and never meets a
    snapshot half replaced.
    """

    def __init__(self, spark: SparkSession, lake_root: str, complete_only: bool = False):
        self.spark, self.root = spark, lake_root
        index = lake_index(spark, lake_root)
        # One row per converted file.
        self.snapshots = (index.where("is_complete") if complete_only else index).collect()

    def sources(self) -> list[str]:
        """Names of the converted sources that have rows."""
        return sorted({r["source"] for r in self.snapshots if r["folder"]})

    def scan(self, *sources: str) -> DataFrame:
        """All rows of the given sources together, columns merged by name; NULL where a file lacks one."""
        tables = []
        for source in sources:
            folders = [f"{self.root}/{r['folder']}" for r in self.snapshots if r["source"] == source and r["folder"]]
            if folders:
                tables.append(self.spark.read.option("mergeSchema", "true").parquet(*sorted(folders)))
        if not tables:
            return self.spark.createDataFrame([], LINEAGE)
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def lake_scan(spark: SparkSession, lake_root: str, *sources: str) -> DataFrame:
    """Every converted snapshot of ``sources`` as of now."""
    return Lake(spark, lake_root).scan(*sources)
