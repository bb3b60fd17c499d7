"""Ranks within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.session import materialize


def exact_quotient(num: str, den: str) -> list[Column]:
    """``num / den`` as three whole numbers that order and compare as the exact quotient does.

    For ``decimal(18, 2)`` columns with ``den > 0``.  They are the quotient's whole part
    and its first 36 decimals in two halves; two different quotients of such numbers
    differ by more than the last of these decimals.
    """
    n, d = (F.expr(f"cast({c} * 100 as decimal(18, 0))") for c in (num, den))
    scale = F.lit(10**18).cast("decimal(19, 0)")
    rest = F.pmod(n, d).cast("decimal(18, 0)")
    rest2 = F.pmod((rest * scale).cast("decimal(38, 0)"), d).cast("decimal(18, 0)")

    def whole(amount: Column, remainder: Column) -> Column:
        return ((amount - remainder).cast("decimal(38, 0)") / d).cast("decimal(19, 0)")

    last = (rest2 * scale).cast("decimal(38, 0)")
    return [whole(n, rest), whole((rest * scale).cast("decimal(38, 0)"), rest2), whole(last, F.pmod(last, d))]


def rank_counts(df: DataFrame, groups: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per group and different ``order`` value: rows with a lower value (``n_below``), and rows of the group (``n_group``).

    Equal values are counted first.  The values are then sorted across tasks, and each
    task starts from the totals of those before it, so no task holds a whole group.
    """
    groups, order = list(groups), list(order)
    counts = df.groupBy(*groups, *order).agg(F.count(F.lit(1)).alias("__n"))
    # Written once: the task that a value was sorted into stays the same for both uses.
    placed = materialize(counts.repartitionByRange(*groups, *order).withColumn("__task", F.spark_partition_id()))
    before = Window.partitionBy(*groups).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*groups, "__task").agg(F.sum("__n").alias("__in_task")).select(
        *groups,
        "__task",
        F.coalesce(F.sum("__in_task").over(before), F.lit(0)).alias("__before"),
        F.sum("__in_task").over(Window.partitionBy(*groups)).alias("n_group"),
    )
    within = Window.partitionBy(*groups, "__task").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("__n").over(within), F.lit(0))
    ranked = placed.withColumn("__lower", lower).join(totals, [*groups, "__task"])
    return ranked.select(*groups, *order, (F.col("__before") + F.col("__lower")).alias("n_below"), "n_group")
