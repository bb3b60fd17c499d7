"""Type 2 history from repeated snapshots.

Input is a table of *sightings*: one row per key and observation date, plus a
calendar of all observation dates.  Each key's timeline is bounded by the number
of observation dates, so windows partitioned by key stay small however large
the snapshots grow.  The calendar has one row per observation date and is the
only side that is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.columns import distinct_from


def snapshot_calendar(dates: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Number distinct observation dates and attach the next one.

    Returns ``date_col``, ``seq`` (1 for the earliest) and
    ``next_snapshot_date`` (NULL for the last).  The distinct dates are few (one
    per snapshot day), so the global window runs on a tiny table.
    """
    d = dates.select(date_col).distinct()
    w = Window.orderBy(date_col)
    return d.select(
        F.col(date_col),
        F.row_number().over(w).cast("int").alias("seq"),
        F.lead(date_col).over(w).alias("next_snapshot_date"),
    )


def change_flags(
    sightings: DataFrame,
    key: str,
    date_col: str,
    tracked: Sequence[str],
    seq_col: str = "seq",
) -> DataFrame:
    """Flag first sightings, returns after a gap and tracked changes.

    ``sightings`` carries the calendar ``seq`` of its date.  Adds
    ``is_first_sighting``, ``is_return`` (previous observation date had no
    sighting), ``is_change`` (a tracked column differs NULL-safely from the
    previous sighting), ``starts_version`` and ``changed_attributes`` (names of
    the differing columns, in the order given).
    """
    tracked = list(tracked)
    w = Window.partitionBy(key).orderBy(date_col)
    prev = F.lag(F.struct(F.col(seq_col).alias("__seq"), *[F.col(c) for c in tracked])).over(w)
    df = sightings.withColumn("__prev", prev)
    first = F.col("__prev").isNull()
    diffs = [F.when(distinct_from(F.col(c), F.col(f"__prev.{c}")), F.lit(c)) for c in tracked]
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*diffs)))
    df = (
        df.withColumn("is_first_sighting", first)
        .withColumn("is_return", ~first & (F.col("__prev.__seq") != F.col(seq_col) - 1))
        .withColumn("changed_attributes", changed)
        .withColumn("is_change", ~first & (F.size("changed_attributes") > 0))
    )
    df = df.withColumn("starts_version", F.col("is_first_sighting") | F.col("is_return") | F.col("is_change"))
    return df.drop("__prev")


def scd2_versions(
    flagged: DataFrame,
    key: str,
    date_col: str,
    tracked: Sequence[str],
    carried: Sequence[str],
    next_date_col: str = "next_snapshot_date",
) -> DataFrame:
    """Collapse runs of sightings into present versions.

    A running sum of ``starts_version`` numbers the runs.  Per run:
    ``valid_from`` is the first date, ``valid_to`` the calendar date after the
    last sighting (NULL when seen on the last date), tracked columns come from
    the run (they are equal within it), ``carried`` columns from the last
    sighting, even when NULL, and ``n_snapshots_observed`` counts sightings.
    """
    w = Window.partitionBy(key).orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    runs = flagged.withColumn("__run", F.sum(F.col("starts_version").cast("int")).over(w))
    last = F.max_by(
        F.struct(F.col(next_date_col).alias("__next"), *[F.col(c) for c in list(tracked) + list(carried)]),
        F.col(date_col),
    )
    versions = runs.groupBy(key, "__run").agg(
        F.min(date_col).alias("valid_from"),
        last.alias("__last"),
        F.count(F.lit(1)).cast("int").alias("n_snapshots_observed"),
    )
    return versions.select(
        F.col(key),
        F.col("valid_from"),
        F.col("__last.__next").alias("valid_to"),
        F.lit(True).alias("is_present"),
        *[F.col(f"__last.{c}").alias(c) for c in list(tracked) + list(carried)],
        F.col("n_snapshots_observed"),
    )


def absence_versions(
    versions: DataFrame,
    key: str,
    kept: Sequence[str],
    absent_values: dict[str, object] | None = None,
) -> DataFrame:
    """Add ``is_present = false`` versions for gaps and disappearances.

    A present version whose ``valid_to`` is set but is not the next version's
    ``valid_from`` is followed by an absent version from that ``valid_to`` until
    the next present version (open when there is none).  Absent versions keep
    the ``kept`` columns, take ``absent_values`` literals, NULL elsewhere, and
    ``n_snapshots_observed`` 0.  Then every version is numbered from 1 by
    ``valid_from`` and ``is_current`` marks the open one.
    """
    absent_values = absent_values or {}
    w = Window.partitionBy(key).orderBy("valid_from")
    nxt = versions.withColumn("__next_from", F.lead("valid_from").over(w))
    gap = F.col("valid_to").isNotNull() & (F.col("__next_from").isNull() | (F.col("__next_from") != F.col("valid_to")))
    cols = list(versions.columns)
    absent_cols = []
    for c in cols:
        dtype = versions.schema[c].dataType
        if c == key:
            absent_cols.append(F.col(key))
        elif c == "valid_from":
            absent_cols.append(F.col("valid_to").alias("valid_from"))
        elif c == "valid_to":
            absent_cols.append(F.col("__next_from").alias("valid_to"))
        elif c == "is_present":
            absent_cols.append(F.lit(False).alias("is_present"))
        elif c == "n_snapshots_observed":
            absent_cols.append(F.lit(0).cast(dtype).alias(c))
        elif c in kept:
            absent_cols.append(F.col(c))
        elif c in absent_values:
            absent_cols.append(F.lit(absent_values[c]).cast(dtype).alias(c))
        else:
            absent_cols.append(F.lit(None).cast(dtype).alias(c))
    present = F.struct(*[F.col(c) for c in cols])
    absent = F.struct(*absent_cols)
    # One pass: each version emits itself and, after a gap, its absence.
    both = nxt.select(F.explode(F.array_compact(F.array(present, F.when(gap, absent)))).alias("__v")).select("__v.*")
    return both.withColumn("version_number", F.row_number().over(w).cast("int")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )
