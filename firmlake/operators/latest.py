"""Top-1-per-key operators built on aggregates, not windows.

The greatest value of a struct is an ordinary aggregate, so Spark runs it with a
partial (map-side) phase: a key that holds a large share of all rows is reduced
on every mapper before the shuffle, and no task ever sees the whole group.  A
``row_number()`` window would instead sort the whole group inside one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOP = "__top"


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    count_as: str | None = None,
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Keep, per ``keys``, the whole row with the greatest ``order`` tuple.

    ``order`` is compared lexicographically, NULL lowest; give it a unique
    tie-breaker so the winner is deterministic.  The winner keeps all of its
    values, NULLs included.  ``count_as`` adds the number of input rows per key,
    ``also`` further aggregates by name.  Output columns are ``keys``, then the
    remaining columns in input order, then the count and the aggregates.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c.alias(f"__order{i}") for i, c in enumerate(order)]
    # Order columns travel once: the greatest row is the one whose leading columns are greatest.
    named = {c for c in order if isinstance(c, str)}
    aggs = [F.max(F.struct(*order_cols, *[F.col(c) for c in rest if c not in named])).alias(_TOP)]
    added = {count_as: F.count(F.lit(1))} if count_as else {}
    added |= also or {}
    aggs += [a.alias(name) for name, a in added.items()]
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"{_TOP}.{c}").alias(c) for c in rest]
    cols += [F.col(name) for name in added]
    return out.select(*cols)


def latest_value(value: str | Column, order: str | Column, skip_nulls: bool = False) -> Column:
    """Aggregate: ``value`` at the greatest ``order``.

    With ``skip_nulls`` rows whose value is NULL are ignored (NULL only when all
    are NULL); otherwise the newest row wins even if its value is NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    o = F.col(order) if isinstance(order, str) else order
    if skip_nulls:
        return F.max_by(v, F.when(v.isNotNull(), o))
    return F.max_by(F.struct(v.alias("v")), o)["v"]
