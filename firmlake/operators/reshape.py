"""Reshaping between wide and long layouts, NULLs always kept."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_periods(
    df: DataFrame,
    ids: Sequence[str],
    measures: Mapping[str, str],
    periods: Sequence[int],
    period_col: str = "quarter",
    pattern: str = "{measure}_q{period}",
) -> DataFrame:
    """Turn ``measure x period`` columns into one row per period.

    ``measures`` maps each measure name to its output type.  Every input row
    gives exactly ``len(periods)`` rows, including periods whose values are all
    NULL (a plain multi-column unpivot would drop them).  The explode is a
    narrow generator: no shuffle.
    """
    structs = [
        F.struct(
            F.lit(p).cast("int").alias(period_col),
            *[F.col(pattern.format(measure=m, period=p)).cast(t).alias(m) for m, t in measures.items()],
        )
        for p in periods
    ]
    return df.select(*[F.col(c) for c in ids], F.inline(F.array(*structs)))


def unpivot_metrics(
    df: DataFrame,
    ids: Sequence[str],
    metrics: Sequence[str],
    value_type: str = "bigint",
    metric_col: str = "metric",
    value_col: str = "value",
) -> DataFrame:
    """Metric columns become ``(metric, value)`` rows, NULL values kept."""
    casted = df.select(*[F.col(c) for c in ids], *[F.col(m).cast(value_type).alias(m) for m in metrics])
    return casted.unpivot(list(ids), list(metrics), metric_col, value_col)


def pivot_codes(
    df: DataFrame,
    key: Sequence[str],
    code_col: str,
    value_col: str,
    mapping: Mapping[str, str],
) -> DataFrame:
    """Listed codes of a long table become named columns, one row per key.

    Rows with other codes are filtered out before the shuffle, so only keys
    holding at least one listed code appear.  Each code must occur at most once
    per key; its value (NULL included) fills the column.
    """
    codes = list(mapping)
    listed = df.where(F.col(code_col).isin(codes))
    pivoted = listed.groupBy(*key).pivot(code_col, codes).agg(F.first(value_col))
    return pivoted.select(*[F.col(k) for k in key], *[F.col(c).alias(mapping[c]) for c in codes])
