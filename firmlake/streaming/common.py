"""Shared pieces of the streaming jobs: sources, state folders and idempotent batch sinks.

Every stream runs with a checkpoint location, so a restart resumes from the
last committed micro-batch.  ``foreachBatch`` sinks write into folders named by
batch id and commit them with a marker written last: a batch that is replayed
after a failure rewrites exactly its own folder, so nothing is counted twice,
and readers only see committed batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.session import work_dir
from firmlake.sources.lake import table_path
from firmlake.sources.publish import file_system

MARKER = "_COMMITTED"
# Layout version of stream state; a new layout starts fresh state folders
# instead of resuming from checkpoints it cannot read.
STATE_VERSION = "s2"


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``root``.

    A table stored as a folder streams its files; a table stored as one file is
    streamed through its parent folder with a file-name filter.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, p, _ = file_system(spark, path)
    if fs.getFileStatus(p).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())


def state_dir(spark: SparkSession, job: str, root: str) -> str:
    """Checkpoint and state folder of one streaming job over one input root."""
    fs, p, _ = file_system(spark, root)
    key = hashlib.sha1(fs.makeQualified(p).toString().encode("utf-8")).hexdigest()[:12]
    return work_dir(spark, f"streams/{STATE_VERSION}/{job}/{key}")


class BatchLog:
    """Folder of per-batch tables ``batch=<id>`` committed by a marker.

    ``write`` is idempotent per batch id; ``committed`` lists finished batches;
    ``read`` returns every committed batch with its ``batch`` column.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def is_committed(self, batch_id: int) -> bool:
        fs, p, jvm = file_system(self.spark, f"{self._batch_path(batch_id)}/{MARKER}")
        return fs.exists(p)

    def committed(self) -> list[int]:
        fs, p, _ = file_system(self.spark, self.path)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("batch=") and self.is_committed(int(name.split("=", 1)[1])):
                out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def write(self, batch_id: int, df: DataFrame) -> None:
        if self.is_committed(batch_id):
            return
        df.write.mode("overwrite").parquet(self._batch_path(batch_id))
        fs, p, _ = file_system(self.spark, f"{self._batch_path(batch_id)}/{MARKER}")
        fs.create(p, True).close()

    def read(self) -> DataFrame | None:
        ids = self.committed()
        if not ids:
            return None
        paths = [self._batch_path(i) for i in ids]
        df = self.spark.read.option("basePath", self.path).parquet(*paths)
        return df.withColumn("batch", F.col("batch").cast("long"))

    def latest_before(self, batch_id: int) -> DataFrame | None:
        """The newest committed batch table with an id below ``batch_id``."""
        ids = [i for i in self.committed() if i < batch_id]
        if not ids:
            return None
        return self.spark.read.parquet(self._batch_path(ids[-1]))

    def latest(self) -> DataFrame | None:
        ids = self.committed()
        return self.spark.read.parquet(self._batch_path(ids[-1])) if ids else None


def run_to_end(writer) -> None:
    """Start a stream writer with an available-now trigger and wait until it has drained its input."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
