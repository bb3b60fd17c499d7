"""Publishing several tables as one version, visible only when complete.

Plain Parquet has no multi-table transaction, so each publication writes a new
version folder and, last, a ``_PUBLISHED`` marker.  Readers take the newest
version that has a marker; a failed or partial run leaves the previous version
the newest readable one.  One writer at a time is assumed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_PUBLISHED"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, the path on it, and the JVM gateway."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def published_versions(spark: SparkSession, base: str) -> list[str]:
    """Version folders under ``base`` that carry a marker, oldest first."""
    fs, p, jvm = file_system(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), MARKER)):
            out.append(st.getPath().getName())
    return sorted(out)


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest published version, or None."""
    versions = published_versions(spark, base)
    return f"{base}/{versions[-1]}" if versions else None


def read_published(spark: SparkSession, base: str, table: str, version: str | None = None) -> DataFrame:
    """Read ``table`` from one version: the newest, or the path that :func:`latest_version` gave earlier.

    A reader of several tables takes the version once and passes it each time,
    so that a publication in between cannot mix two versions.
    """
    v = version or latest_version(spark, base)
    if v is None:
        raise FileNotFoundError(f"no published version under {base}")
    return spark.read.parquet(f"{v}/{table}")


class Publication:
    """A new version under ``base``: written table by table, then made visible as a whole or discarded."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.path = f"{base}/v{int(time.time() * 1000):015d}"
        self.counts: dict[str, int] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table and return it as readers will see it."""
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.path}/{name}")
        written = self.spark.read.parquet(f"{self.path}/{name}")
        self.counts[name] = written.count()
        return written

    def release(self) -> None:
        """Write the marker that makes the version visible."""
        fs, p, _ = file_system(self.spark, f"{self.path}/{MARKER}")
        out = fs.create(p, False)
        out.write(bytearray("\n".join(f"{k}\t{v}" for k, v in self.counts.items()).encode("utf-8")))
        out.close()

    def discard(self) -> None:
        """Delete the tables that this publication wrote."""
        for name in self.counts:
            fs, p, _ = file_system(self.spark, f"{self.path}/{name}")
            fs.delete(p, True)


def publish(spark: SparkSession, tables: dict[str, DataFrame], base: str) -> dict[str, int]:
    """Write every table into a new version folder, then the marker; return row counts.

    Counts come from the written files' metadata, so they describe exactly
    what readers will see.
    """
    new = Publication(spark, base)
    for name, df in tables.items():
        new.write(name, df)
    new.release()
    return new.counts


def write_version(spark: SparkSession, df: DataFrame, base: str) -> str:
    """Write one table as a new marked version under ``base``; never touches a version being read."""
    publish(spark, {"table": df}, base)
    return latest_version(spark, base)


def read_latest(spark: SparkSession, base: str, default: DataFrame) -> DataFrame:
    """Newest marked version of a single-table store, or ``default`` when there is none."""
    v = latest_version(spark, base)
    return spark.read.parquet(f"{v}/table") if v else default


def write_log(spark: SparkSession, log: DataFrame, base: str) -> str:
    """Write a log as a new version in text CSV with a header; an unquoted empty field is NULL."""
    new = Publication(spark, base)
    text = log.select(*[F.col(c).cast("string").alias(c) for c in log.columns])
    text.write.mode("errorifexists").option("header", "true").option("emptyValue", '""').csv(f"{new.path}/table")
    new.counts["table"] = 1
    new.release()
    return new.path


def read_log(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a text CSV log with a header; every column is text."""
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.read.schema(schema).option("header", "true").option("enforceSchema", "false").csv(path)
