"""As-of joins: attach to each left row the nearest right row in time.

Spark has no as-of join, and a range join on ``by`` would emit every pair of a
key before filtering.  Instead both sides are tagged and unioned, partitioned by
``by`` and sorted by time; ``last(payload, ignorenulls=True)`` over a running
frame carries the nearest right row forward to every left row.  The right row
travels as one struct, so a NULL in its newest version is never filled from an
older version.

Sort time ascending for a backward match (latest right row at or before the
left time) and descending for a forward match (earliest right row after it).
On equal times right rows sort before left rows for an inclusive match and
after them for a strict one.  Right rows with a NULL key or time are dropped; a
left row with a NULL key or time gets no match.

The window is partitioned by ``by``; callers pass sides that are already
reduced to one row per key and period (a company's quarters and releases), so
a partition is bounded by the number of periods, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    right_cols: Sequence[str] | None = None,
    direction: str = "backward",
    strict: bool = False,
    tiebreak: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """Left as-of join of ``right`` onto ``left``.

    ``direction`` is ``"backward"`` (greatest right time ``<=`` left time, or
    ``<`` when ``strict``) or ``"forward"`` (smallest right time ``>=`` left
    time, or ``>`` when ``strict``).  ``right_cols`` (default: all right columns
    other than ``by``) are added with ``prefix``; ``right_on`` is included if
    listed.  ``tiebreak`` orders right rows that share a time: the greatest
    wins for backward and the least for forward.  One output row per left row.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    by = list(by)
    if right_cols is None:
        right_cols = [c for c in right.columns if c not in by]
    right_cols = list(right_cols)
    tiebreak = list(tiebreak)

    # Side rank: the row sorted first at equal time is the one a left row can
    # see.  Inclusive: right first.  Strict: left first.
    right_rank, left_rank = (0, 1) if not strict else (1, 0)

    left_cols = left.columns
    l = left.select(
        *[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)],
        F.col(left_on).alias("__t"),
        F.lit(left_rank).alias("__side"),
        F.struct(*[F.col(c) for c in left_cols]).alias("__left"),
        F.lit(None).cast(right.select(F.struct(*[F.col(c) for c in right_cols]).alias("s")).schema["s"].dataType).alias("__right"),
        *[F.lit(None).cast(right.schema[c].dataType).alias(f"__tb{i}") for i, c in enumerate(tiebreak)],
    )
    r_valid = right
    for c in by + [right_on]:
        r_valid = r_valid.where(F.col(c).isNotNull())
    r = r_valid.select(
        *[F.col(c).alias(f"__by{i}") for i, c in enumerate(by)],
        F.col(right_on).alias("__t"),
        F.lit(right_rank).alias("__side"),
        F.lit(None).cast(left.select(F.struct(*[F.col(c) for c in left_cols]).alias("s")).schema["s"].dataType).alias("__left"),
        F.struct(*[F.col(c) for c in right_cols]).alias("__right"),
        *[F.col(c).alias(f"__tb{i}") for i, c in enumerate(tiebreak)],
    )
    both = l.unionByName(r)
    if direction == "backward":
        t_order = [F.col("__t").asc_nulls_first()]
        tb_order = [F.col(f"__tb{i}").asc_nulls_first() for i in range(len(tiebreak))]
    else:
        t_order = [F.col("__t").desc_nulls_first()]
        tb_order = [F.col(f"__tb{i}").desc_nulls_last() for i in range(len(tiebreak))]
    w = (
        Window.partitionBy(*[F.col(f"__by{i}") for i in range(len(by))])
        .orderBy(*t_order, F.col("__side").asc(), *tb_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carried = both.withColumn("__match", F.last("__right", ignorenulls=True).over(w))
    # A left row whose time is NULL sorts ahead of every right row, and one
    # whose key is NULL shares its partition only with other NULL-key left rows.
    out = carried.where(F.col("__side") == left_rank).where(F.col("__left").isNotNull())
    return out.select(
        *[F.col(f"__left.{c}").alias(c) for c in left_cols],
        *[F.col(f"__match.{c}").alias(f"{prefix}{c}") for c in right_cols],
    )


@dataclass
class AsofSide:
    """One right side of :func:`asof_join_many`."""

    df: DataFrame
    on: str
    cols: Sequence[str]
    direction: str = "backward"
    strict: bool = False
    prefix: str = ""
    tiebreak: Sequence[str] = field(default_factory=tuple)


def asof_join_many(
    left: DataFrame,
    by: Sequence[str],
    left_on: str,
    sides: Sequence[AsofSide],
    partition_aggs: Sequence[tuple[str, int, Callable]] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Several as-of joins on the same key in one shuffle.

    All sides are tagged and unioned once; every side gets its own running
    window over the same ``partitionBy(by)``, so Spark exchanges the union a
    single time and only re-sorts inside each partition.  ``partition_aggs``
    adds per-key aggregates of a side's rows over the whole partition, given as
    ``(name, side_index, fn)`` where ``fn`` maps the side's payload
    struct column to an aggregate Column.  ``partitions`` sets how many tasks share
    the keys, for a caller whose result grows well beyond ``left``.  Same matching
    rules as :func:`asof_join`; one output row per left row.
    """
    by = list(by)
    left_cols = [c for c in left.columns if c not in by]
    left_type = left.select(F.struct(*[F.col(c) for c in left_cols]).alias("s")).schema["s"].dataType
    payload_types = [
        s.df.select(F.struct(*[F.col(c) for c in s.cols]).alias("s")).schema["s"].dataType for s in sides
    ]
    t_type = left.schema[left_on].dataType

    def tagged(df: DataFrame, kind: int, t: str, left_struct, payloads, tbs) -> DataFrame:
        return df.select(
            *[F.col(c) for c in by],
            F.col(t).cast(t_type).alias("__t"),
            F.lit(kind).alias("__kind"),
            left_struct.alias("__left"),
            *[p.alias(f"__r{i}") for i, p in enumerate(payloads)],
            *[tb.alias(name) for name, tb in tbs],
        )

    tb_names = [(i, j, f"__tb{i}_{j}", s.df.schema[c].dataType) for i, s in enumerate(sides) for j, c in enumerate(s.tiebreak)]
    null_tbs = [(name, F.lit(None).cast(dt)) for _, _, name, dt in tb_names]
    parts = [
        tagged(
            left,
            -1,
            left_on,
            F.struct(*[F.col(c) for c in left_cols]),
            [F.lit(None).cast(pt) for pt in payload_types],
            null_tbs,
        )
    ]
    for i, s in enumerate(sides):
        valid = s.df
        for c in by + [s.on]:
            valid = valid.where(F.col(c).isNotNull())
        payloads = [
            F.struct(*[F.col(c) for c in s.cols]) if k == i else F.lit(None).cast(pt) for k, pt in enumerate(payload_types)
        ]
        tbs = [
            (name, F.col(sides[si].tiebreak[sj]) if si == i else F.lit(None).cast(dt)) for si, sj, name, dt in tb_names
        ]
        parts.append(tagged(valid, i, s.on, F.lit(None).cast(left_type), payloads, tbs))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    if partitions:
        both = both.repartition(partitions, *by)

    # Keys keep their names, so the result stays hash-partitioned by them and a
    # later window or aggregate on the same keys needs no new shuffle.
    part = Window.partitionBy(*[F.col(c) for c in by])
    out = both
    for i, s in enumerate(sides):
        # Equal times: this side's rows before left rows when inclusive, after when strict.
        rank = F.when(F.col("__kind") == i, F.lit(2 if s.strict else 0)).otherwise(F.lit(1))
        if s.direction == "backward":
            t_order = F.col("__t").asc_nulls_first()
            tbs = [F.col(name).asc_nulls_first() for si, _, name, _ in tb_names if si == i]
        else:
            t_order = F.col("__t").desc_nulls_first()
            tbs = [F.col(name).desc_nulls_last() for si, _, name, _ in tb_names if si == i]
        w = part.orderBy(t_order, rank, *tbs).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(f"__m{i}", F.last(f"__r{i}", ignorenulls=True).over(w))
    for name, i, fn in partition_aggs:
        out = out.withColumn(name, fn(F.col(f"__r{i}")).over(part))
    out = out.where(F.col("__kind") == -1)
    return out.select(
        *[F.col(c) if c in by else F.col(f"__left.{c}").alias(c) for c in left.columns],
        *[F.col(f"__m{i}.{c}").alias(f"{s.prefix}{c}") for i, s in enumerate(sides) for c in s.cols],
        *[F.col(name) for name, _, _ in partition_aggs],
    )
