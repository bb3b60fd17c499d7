"""Comparison helpers: Spark results against DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import functools
import os
import re
from collections import Counter

import duckdb

from firmlake import jobs

TABLES = (
    "tax_release_rows",
    "register_rows",
    "report_rows",
    "element_rows",
    "landed_files",
    "snapshot_manifest",
    "fetch_checks",
    "conversion_log",
    "publisher_pages",
    "activity_sections",
)


# Job results that reference SQL may build on.
DERIVED = ("register_history", "register_change_events", "tax_revisions", "company_quarter_facts", "join_coverage", "quarters_latest", "report_link_coverage")


@functools.cache
def job_result(spark, root: str, name: str):
    return getattr(jobs, name)(spark, root).toArrow()


def duck(spark, root: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name in DERIVED:
        if re.search(rf"\b{name}\b", sql):
            con.register(name, job_result(spark, root, name))
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"SELECT {cols} FROM ({sql})").fetchall()


def _norm(v):
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(spark_df, root: str, sql: str) -> int:
    """Multiset equality of all columns; returns the row count."""
    columns = spark_df.columns
    got = Counter(rows_of(spark_df))
    want = Counter(tuple(_norm(x) for x in r) for r in duck(spark_df.sparkSession, root, sql, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}"
    )
    return sum(got.values())
