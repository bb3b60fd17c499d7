"""Resolution of repeated figures for one key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolution(n_rows: Column, min_value: Column, max_value: Column) -> Column:
    """``single`` for one row, ``identical_copies`` when min equals max, else ``conflict``."""
    return (
        F.when(n_rows == 1, F.lit("single"))
        .when(min_value == max_value, F.lit("identical_copies"))
        .otherwise(F.lit("conflict"))
    )


def resolved_value(n_rows: Column, min_value: Column, max_value: Column) -> Column:
    """The resolved figure: ``min_value`` unless the rows conflict, then NULL."""
    return F.when(resolution(n_rows, min_value, max_value) != "conflict", min_value)


def resolve_conflicts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: ``single``, ``identical_copies`` or ``conflict``.

    ``n_rows`` counts rows, ``min_value``/``max_value`` ignore NULLs.  A single
    row resolves to itself; several rows with ``min = max`` are identical copies;
    anything else is a conflict, whose ``value`` is NULL.  Min and max decide
    this in one partial aggregate, which a distinct count would not.
    """
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        *extra_aggs,
    )
    n, lo, hi = F.col("n_rows"), F.col("min_value"), F.col("max_value")
    return agg.withColumn("resolution", resolution(n, lo, hi)).withColumn("value", resolved_value(n, lo, hi))
