"""The register history kept between runs: a new snapshot rewrites only the companies it changes.

Each run writes the new versions of the companies it touched to a folder of its own;
a company's rows of the newest run replace all earlier ones.  After
:data:`RUNS_UNTIL_FULL` such runs the whole history is written anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlake.plans import register
from firmlake.session import materialize, small
from firmlake.sources.publish import Publication, file_system, latest_version, published_versions, read_published

RUNS_UNTIL_FULL = 30
KEY = ["registry_code", "version_number"]
#: The number of sightings follows from a version's dates, so one more sighting alone rewrites nothing.
KEPT = [c for c in register.HISTORY_COLUMNS if c != "n_snapshots_observed"]
SHOWN = [c for c in KEPT if c not in KEY]


def read_calendar(spark: SparkSession, base: str) -> DataFrame:
    """The observation dates that the kept history covers."""
    return read_published(spark, base, "calendar")


def read_versions(spark: SparkSession, base: str) -> DataFrame:
    """The kept history, without ``n_snapshots_observed``."""
    tables = []
    for run in reversed(published_versions(spark, base)):
        fs, full, _ = file_system(spark, f"{base}/{run}/full")
        whole = fs.exists(full)
        tables.append(spark.read.parquet(f"{base}/{run}/{'full' if whole else 'changes'}").withColumn("_run", F.lit(run)))
        if whole:
            break
    rows = reduce(DataFrame.unionByName, tables)
    newest = F.max("_run").over(Window.partitionBy("registry_code"))
    # A company that vanished altogether leaves a row without a version number.
    return rows.withColumn("_newest", newest).where("_run = _newest and version_number is not null").select(KEPT)


def read_history(spark: SparkSession, base: str) -> DataFrame:
    """The kept history with all columns of :func:`~firmlake.plans.register.register_history`."""
    dates = read_calendar(spark, base).select("snapshot_date", "seq")
    first = dates.select(F.col("snapshot_date").alias("valid_from"), F.col("seq").alias("_first"))
    after = dates.select(F.col("snapshot_date").alias("valid_to"), F.col("seq").alias("_after"))
    rows = read_versions(spark, base).join(small(first), "valid_from").join(small(after), "valid_to", "left")
    seen = F.coalesce("_after", F.lit(dates.count() + 1)) - F.col("_first")
    observed = F.when(F.col("is_present"), seen).otherwise(0).cast("int")
    return rows.withColumn("n_snapshots_observed", observed).select(*register.HISTORY_COLUMNS)


def start_history(history: DataFrame, calendar: DataFrame, base: str) -> None:
    """Write a history that was built from all rows, as the state to carry on from."""
    new = Publication(history.sparkSession, base)
    new.write("full", history.select(KEPT))
    new.write("calendar", calendar)
    new.release()


def _sightings_of(versions: DataFrame, calendar: DataFrame, last: int) -> DataFrame:
    """The sightings that present versions stand for: one on each observation date, up to number ``last``."""
    dates = small(calendar.select("snapshot_date", "seq", "next_snapshot_date"))
    first = dates.select(F.col("snapshot_date").alias("valid_from"), F.col("seq").alias("_first"))
    after = dates.select(F.col("snapshot_date").alias("valid_to"), F.col("seq").alias("_after"))
    rows = versions.where("is_present").join(first, "valid_from").join(after, "valid_to", "left")
    rows = rows.withColumn("seq", F.explode(F.sequence("_first", F.coalesce(F.col("_after") - 1, F.lit(last)))))
    return rows.join(dates, "seq")


def update_history(companies: DataFrame, calendar: DataFrame, base: str) -> DataFrame:
    """Bring the kept history up to date with new snapshots; returns the versions that differ.

    ``companies`` are the staged rows of all snapshots and ``calendar`` their
    observation dates.  Only rows of new snapshots are compared with the versions
    in force on their dates; companies that differ are rebuilt, from their kept
    versions and the new sightings, or from their staged rows if a snapshot is not
    later than all known ones.  The result has ``change`` (``added``,
    ``changed`` or ``removed``) and the version after, or before for ``removed``;
    no rows when nothing new came.
    """
    spark = companies.sparkSession
    known = read_calendar(spark, base).select("snapshot_date", "snapshot_id")
    new = calendar.join(known, ["snapshot_date", "snapshot_id"], "left_anti").select("snapshot_date", "snapshot_id", "seq").collect()
    before = read_versions(spark, base)
    if not new:
        return before.limit(0).select(F.lit("").alias("change"), *KEPT)
    attributes = [*register.TRACKED, *register.CARRIED]
    # One element per new snapshot.
    dates = F.array(*[F.lit(r["snapshot_date"]) for r in new])
    in_force = F.filter(dates, lambda d: (d >= F.col("valid_from")) & F.coalesce(d < F.col("valid_to"), F.lit(True)))
    expected = before.where("is_present").select(
        "registry_code", F.explode(in_force).alias("snapshot_date"), F.struct(*attributes).alias("expected")
    )
    rows = companies.where(F.col("_snapshot_id").isin(*[r["snapshot_id"] for r in new]))
    seen = materialize(register.sightings(rows, calendar))
    found = seen.select("registry_code", "snapshot_date", F.struct(*attributes).alias("found"))
    both = expected.join(found, ["registry_code", "snapshot_date"], "full")
    touched = materialize(both.where(~F.col("expected").eqNullSafe(F.col("found"))).select("registry_code").distinct())

    old = before.join(touched, "registry_code", "left_semi")
    last = known.count()
    columns = ["registry_code", "snapshot_date", "seq", "next_snapshot_date", *attributes]
    if min(r["seq"] for r in new) > last:
        earlier = _sightings_of(old, calendar, last).select(columns)
        sightings = earlier.union(seen.join(touched, "registry_code", "left_semi").select(columns))
    else:
        sightings = register.sightings(companies.join(touched, "registry_code", "left_semi"), calendar)
    after = materialize(register.register_history(sightings).select(KEPT))

    old, shown = materialize(old), F.struct(*SHOWN)
    sides = old.select(*KEY, shown.alias("old")).join(after.select(*KEY, shown.alias("new")), KEY, "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changes = sides.where(~F.col("old").eqNullSafe(F.col("new"))).select(change.alias("change"), *KEY, F.coalesce("new", "old").alias("v"))
    changes = materialize(changes.select("change", *KEY, "v.*").select("change", *KEPT))

    run = Publication(spark, base)
    if len(published_versions(spark, base)) % RUNS_UNTIL_FULL == 0:
        run.write("full", before.join(touched, "registry_code", "left_anti").unionByName(after))
    else:
        gone = touched.join(after, "registry_code", "left_anti")
        run.write("changes", after.unionByName(gone, allowMissingColumns=True))
    run.write("calendar", calendar)
    run.release()
    return changes


def has_history(spark: SparkSession, base: str) -> bool:
    return latest_version(spark, base) is not None
