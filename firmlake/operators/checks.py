"""Data contracts: each check returns its violating rows (or a count table).

Row checks on one table are plain filters or a single aggregate, so a whole
contract suite costs about one scan per table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.columns import not_distinct


def not_null_counts(df: DataFrame, cols: Sequence[str], where: Column | None = None) -> DataFrame:
    """One aggregate: rows checked and NULL count per column.

    Returns ``column_name``, ``n_rows``, ``n_violations``, one row per column.
    """
    base = df if where is None else df.where(where)
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(F.col(c).isNull()).alias(f"__v{i}") for i, c in enumerate(cols)]
    row = base.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__v{i}").alias("n_violations")) for i, c in enumerate(cols)]
    return row.select(F.col("__n").alias("n_rows"), F.inline(F.array(*pairs))).select(
        "column_name", "n_rows", "n_violations"
    )


def check_unique(df: DataFrame, cols: Sequence[str], ignore_nulls: bool = False) -> DataFrame:
    """Key values held by more than one row, with ``n_rows``.

    NULLs group together, as in a combination-of-columns test; with
    ``ignore_nulls`` rows with a NULL in any key column are skipped, as in a
    single-column uniqueness test.
    """
    base = df
    if ignore_nulls:
        for c in cols:
            base = base.where(F.col(c).isNotNull())
    return base.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside ``values`` with their row counts; NULL passes."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent, with their row counts.

    A left-anti join: the parent key set is shuffled once, never collected.
    """
    parents = parent.select(F.col(field).alias("__parent")).where(F.col("__parent").isNotNull()).distinct()
    orphans = child.where(F.col(col).isNotNull()).join(parents, F.col(col) == F.col("__parent"), "left_anti")
    return orphans.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def check_expression(df: DataFrame, expr: Column) -> DataFrame:
    """Rows where ``expr`` is not true; a NULL result fails."""
    return df.where(~F.coalesce(expr, F.lit(False)))


def check_row_conservation(name: str, before: DataFrame, after: DataFrame, factor: int) -> DataFrame:
    """One row: counts before and after and whether ``after = factor * before``."""
    tagged = before.select(F.lit(1).alias("__b"), F.lit(0).alias("__a")).unionByName(
        after.select(F.lit(0).alias("__b"), F.lit(1).alias("__a"))
    )
    counts = tagged.agg(
        F.coalesce(F.sum("__b"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.coalesce(F.sum("__a"), F.lit(0)).cast("bigint").alias("rows_after"),
    )
    return counts.select(
        F.lit(name).alias("check_name"),
        "rows_before",
        "rows_after",
        F.lit(factor).cast("int").alias("factor"),
        (F.col("rows_after") == F.col("rows_before") * factor).alias("passes"),
    )


def check_scd2(history: DataFrame, key: str = "registry_code") -> DataFrame:
    """Violations of SCD2 invariants: not exactly one current version per key,
    or a version whose ``valid_to`` differs NULL-safely from the next version's
    ``valid_from``.  Returns ``key``, ``problem``, ``detail``.
    """
    current = (
        history.groupBy(key)
        .agg(F.count_if(F.col("is_current")).alias("__n"))
        .where(F.col("__n") != 1)
        .select(F.col(key), F.lit("current_count").alias("problem"), F.col("__n").cast("string").alias("detail"))
    )
    w = Window.partitionBy(key).orderBy("valid_from", "version_number")
    gaps = (
        history.withColumn("__next_from", F.lead("valid_from").over(w))
        .where(~not_distinct(F.col("valid_to"), F.col("__next_from")))
        .select(F.col(key), F.lit("gap_or_overlap").alias("problem"), F.col("version_number").cast("string").alias("detail"))
    )
    return current.unionByName(gaps)
