"""Spark session settings the library relies on, and the shared work folder.

Everything assumes ANSI mode (strict casts) and a UTC session time zone, since
the lake stores UTC times without a zone.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partition folders such as _snapshot_id=2026-04-11 stay text.
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # The driver keeps the text of every plan; those of a whole build run to megabytes each.
    "spark.sql.maxPlanStringLength": "100000",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "firmlake",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Session for local runs and tests; on a cluster use the cluster's session and :func:`configure`."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the library needs to an existing session.

    Only settings that differ are written: re-setting a session conf is not
    free, and jobs call this every time they start.
    """
    for k, v in REQUIRED_CONF.items():
        if str(spark.conf.get(k, None)).lower() != v.lower():
            spark.conf.set(k, v)
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for checkpoints, stream state and written intermediate tables.

    It lies below ``spark.checkpoint.dir``, or below the checkpoint folder
    already set on the context.  Only a local session without either gets a
    private temporary folder; on a cluster, where executors could not see it,
    that is an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir():
        base = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not base:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="firmlake-")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/rdd")
    return base.rstrip("/") + "/" + name


def materialize(df, by=()):
    """Write ``df`` once to the checkpoint folder and read it back, cutting its lineage.

    The files are compressed Parquet, so readers take only the columns they need,
    and with ``by`` (columns with few, non-NULL values) only the folders they ask for.

    For reduced tables (one row per company and year, or smaller) that a plan
    consumes in more than one branch: without this, Spark recomputes the whole
    upstream plan for every branch.  Runs eagerly; the files live in the
    shared ``spark.checkpoint.dir`` and survive executor loss.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, 'checkpoints')}/{uuid.uuid4().hex}"
    df.write.partitionBy(*by).option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


@contextmanager
def read_size(spark: SparkSession, size: str):
    """Tasks of the jobs started inside read at most ``size`` of files each, for steps that sort what a task reads."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Rows up to which a written table of keys is sent to every task.
SMALL_ROWS = 1_000_000


def small(df):
    """Mark a table of keys for a broadcast join if it has few rows; a larger one is joined by shuffling.

    Counts the rows, so ``df`` should be cheap to read.
    """
    return F.broadcast(df) if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else df
