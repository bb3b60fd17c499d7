"""Order-dependent operators that stay balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  When
one key may hold a third of all rows (many government units share one registry
code), that task becomes the whole job.  :func:`segmented_lag` therefore splits
*hot* keys into segments:

1. A partial aggregate counts rows per key; keys above ``hot_threshold`` are
   hot.  There are at most ``rows / hot_threshold`` of them, so that key list
   has a proven size bound and is broadcast.
2. Rows of a hot key get a segment value from a caller-supplied expression that
   never decreases along the order (for example release date, retrieval time and
   ``line // 100000``).  Other keys form a single segment.  The segment is a
   pure function of the row, so every branch of the plan and every re-executed
   task agrees on it.
3. A window partitioned by ``(keys, segment)`` does the local work in
   parallel; a per-(key, segment) summary, one row per segment, carries the
   last row of each segment to the next one and is joined back on
   ``(keys, segment)``, which is not skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEG = "__seg"
# Rows above which a key is split into segments.
DEFAULT_HOT_THRESHOLD = 1_000_000


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int) -> DataFrame:
    """Keys holding more than ``threshold`` rows (at most ``rows / threshold`` keys)."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > threshold)
        .select(*keys, F.lit(True).alias("__hot"))
    )


def _with_segments(df: DataFrame, keys: Sequence[str], segment: Column, hot: DataFrame) -> DataFrame:
    # At most rows / threshold hot keys: a proven bound, so the list is broadcast.
    tagged = df.join(F.broadcast(hot), on=list(keys), how="left").withColumn("__segval", segment)
    seg_type = tagged.schema["__segval"].dataType
    if not isinstance(seg_type, T.StructType):
        raise TypeError("segment must be a struct column")
    single = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in seg_type.fields])
    return tagged.withColumn(SEG, F.when(F.col("__hot"), F.col("__segval")).otherwise(single)).drop(
        "__hot", "__segval"
    )


def segmented_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    segment: Column | None = None,
    prefix: str = "prev_",
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
) -> DataFrame:
    """Attach the previous row's ``order`` and ``cols`` within each key.

    Rows are ordered by ``order`` (ascending, NULL first), which must be a
    total order within a key.  Adds ``has_prev`` and ``{prefix}{c}`` for every
    column of ``order`` and ``cols``; equivalent to ``lag`` over
    ``partitionBy(keys).orderBy(order)``.  ``segment`` is a struct expression
    that never decreases along ``order``; hot keys are split by it.  Without a
    segment, or when no key exceeds ``hot_threshold`` (checked with one small
    aggregate whose row count is the only thing collected), this is one plain
    window.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    carried = order + [c for c in cols if c not in order]
    payload = F.struct(*[F.col(c) for c in carried])
    sort = [F.col(c).asc_nulls_first() for c in order]

    if segment is None:
        w = Window.partitionBy(*keys).orderBy(*sort)
        out = df.withColumn("__prev", F.lag(payload).over(w))
        extra = [F.col("__prev").isNotNull().alias("has_prev")] + [
            F.col(f"__prev.{c}").alias(f"{prefix}{c}") for c in carried
        ]
        return out.select(*[F.col(c) for c in df.columns], *extra)

    hot = hot_keys(df, keys, hot_threshold)
    # Only a count reaches the driver; without hot keys one plain window is cheapest.
    if hot.limit(1).count() == 0:
        return segmented_lag(df, keys, order, cols, None, prefix)
    seg = _with_segments(df, keys, segment, hot)
    w = Window.partitionBy(*keys, SEG).orderBy(*sort)
    within = seg.withColumn("__prev_in", F.lag(payload).over(w))
    tails = within.groupBy(*keys, SEG).agg(
        F.max_by(payload, F.struct(*[F.col(c) for c in order])).alias("__tail")
    )
    carry = tails.select(
        *[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
        F.col(SEG).alias("__kseg"),
        F.lag("__tail").over(Window.partitionBy(*keys).orderBy(SEG)).alias("__prev_seg"),
    )
    cond = [within[SEG] == carry["__kseg"]] + [within[k] == carry[f"__k{i}"] for i, k in enumerate(keys)]
    joined = within.join(carry, on=cond, how="left")
    prev = F.coalesce(F.col("__prev_in"), F.col("__prev_seg"))
    out = joined.withColumn("__prev", prev)
    extra = [F.col("__prev").isNotNull().alias("has_prev")] + [
        F.col(f"__prev.{c}").alias(f"{prefix}{c}") for c in carried
    ]
    return out.select(*[F.col(c) for c in df.columns], *extra)


def value_bucket(v: Column, steps_per_octave: int = 64) -> Column:
    """A bucket number that never decreases as ``v`` grows (log scale, sign-aware).

    Positive values fall into buckets of relative width ``2 ** (1 / steps)``,
    negative values mirror them below zero and zero has bucket 0.  It depends on
    the value alone, so every task computes the same bucket.
    """
    mag = F.floor(F.log2(F.abs(v)) * steps_per_octave) + 100_000
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def exact_median(
    df: DataFrame,
    groups: Sequence[str],
    value: str | Column,
    name: str = "median",
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
) -> DataFrame:
    """Exact median of ``value`` per group, NULLs skipped, as a double.

    For an even count it is the mean of the two middle values.  Equal values
    are first collapsed to ``(group, value, count)`` by a partial aggregate.  A
    group with at most ``hot_threshold`` distinct values is ranked by one
    window.  Larger groups are searched in two levels: a histogram over
    :func:`value_bucket` locates the buckets holding the middle ranks, and only
    those buckets are ranked, so no task sorts a whole large group.  Groups
    without a non-NULL value are absent from the result.
    """
    groups = list(groups)
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(*[F.col(g) for g in groups], v.cast("double").alias("__v")).where(F.col("__v").isNotNull())
    counted = vals.groupBy(*groups, "__v").agg(F.count(F.lit(1)).alias("__c"))
    hot = counted.groupBy(*groups).agg(F.count(F.lit(1)).alias("__d")).where(F.col("__d") > hot_threshold)
    # Only a count reaches the driver; without hot groups one window is enough.
    if hot.limit(1).count() == 0:
        return _median_by_window(counted, groups, name)

    with_bucket = counted.withColumn("__b", value_bucket(F.col("__v")))
    hist = with_bucket.groupBy(*groups, "__b").agg(F.sum("__c").alias("__bc"))
    w = Window.partitionBy(*groups).orderBy("__b")
    spans = hist.select(
        *groups,
        "__b",
        (F.sum("__bc").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__bc")).alias("__before"),
        F.col("__bc"),
        F.sum("__bc").over(Window.partitionBy(*groups)).alias("__n"),
    )
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor((F.col("__n") + 2) / 2)

    def covers(rank: Column) -> Column:
        return (F.col("__before") < rank) & (rank <= F.col("__before") + F.col("__bc"))

    wanted = spans.where(covers(lo) | covers(hi)).select(*groups, "__b", "__before", lo.alias("__lo"), hi.alias("__hi"))
    # At most two buckets per group are ranked.
    inside = with_bucket.join(wanted, [*groups, "__b"])
    wb = Window.partitionBy(*groups, "__b").orderBy("__v")
    ranked = inside.select(
        *groups,
        "__v",
        "__lo",
        "__hi",
        (F.col("__before") + F.sum("__c").over(wb.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__c") + 1).alias(
            "__start"
        ),
        (F.col("__before") + F.sum("__c").over(wb.rowsBetween(Window.unboundedPreceding, 0))).alias("__upto"),
    )
    lo_v = F.max(F.when((F.col("__start") <= F.col("__lo")) & (F.col("__lo") <= F.col("__upto")), F.col("__v")))
    hi_v = F.max(F.when((F.col("__start") <= F.col("__hi")) & (F.col("__hi") <= F.col("__upto")), F.col("__v")))
    return ranked.groupBy(*groups).agg(((lo_v + hi_v) / 2).alias(name))


def _median_by_window(counted: DataFrame, groups: list[str], name: str) -> DataFrame:
    """Median from ``(group, value, count)`` rows, one running window per group."""
    w = Window.partitionBy(*groups).orderBy("__v")
    # Each distinct value covers the ranks (upto - c, upto].
    spans = counted.select(
        *groups,
        "__v",
        (F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)) - F.col("__c") + 1).alias("__start"),
        F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__upto"),
        F.sum("__c").over(Window.partitionBy(*groups)).alias("__n"),
    )
    lo = F.floor((F.col("__n") + 1) / 2)
    hi = F.floor((F.col("__n") + 2) / 2)
    lo_v = F.max(F.when((F.col("__start") <= lo) & (lo <= F.col("__upto")), F.col("__v")))
    hi_v = F.max(F.when((F.col("__start") <= hi) & (hi <= F.col("__upto")), F.col("__v")))
    return spans.groupBy(*groups).agg(((lo_v + hi_v) / 2).alias(name))
