"""Snapshot logs: manifest catalogue, listing, pending conversions, log upserts and freshness.

The logs hold one row per stored snapshot or fetch, so they grow with the
number of downloads, not with the data.  Windows over one source's day of
fetches are therefore small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.columns import days_between, parse_utc_timestamp

SNAPSHOT_TIME_FORMAT = "yyyy-MM-dd'T'HHmmss'Z'"
# Freshness limits in days (warn, error) per source family.
FRESHNESS_LIMITS = {
    "rik_basic": (2, 4),
    "emta": (100, 120),
    "rik_reports_general": (40, 70),
    "rik_elements": (40, 70),
}


def source_family(source: str | Column) -> Column:
    """Family of a source name; NULL for unknown sources.  Case matters."""
    s = F.col(source) if isinstance(source, str) else source
    return (
        F.when(s.startswith("rik_elements_"), F.lit("rik_elements"))
        .when(s.startswith("emta_"), F.lit("emta"))
        .when(s.isin("rik_basic", "rik_reports_general"), s)
    )


def family_limits(family: Column) -> tuple[Column, Column]:
    """Warn and error day limits of a family column."""
    warn = F.lit(None).cast("int")
    err = F.lit(None).cast("int")
    for fam, (wd, ed) in FRESHNESS_LIMITS.items():
        warn = F.when(family == fam, F.lit(wd)).otherwise(warn)
        err = F.when(family == fam, F.lit(ed)).otherwise(err)
    return warn, err


def with_snapshot_ids(manifest: DataFrame) -> DataFrame:
    """Add ``snapshot_id`` and the typed ``retrieved_at`` to manifest rows.

    The id is the retrieval date, or the retrieval time as
    ``yyyy-MM-dd'T'HHmmss'Z'`` when an earlier row of the same source and day
    holds other content.  Ids that the manifest already has stay as they are.
    The windows cover one source's fetches of one day.
    """
    m = manifest.withColumn("retrieved_at", parse_utc_timestamp("retrieved_at_utc"))
    if "snapshot_id" in manifest.columns:
        return m
    m = m.withColumn("__day", F.substring("retrieved_at_utc", 1, 10))
    day = Window.partitionBy("source", "__day")
    first_sha = F.min_by("sha256", F.struct("retrieved_at", "sha256")).over(day)
    first_other = F.min(F.when(F.col("sha256") != first_sha, F.col("retrieved_at"))).over(day)
    earlier_other = F.when(F.col("sha256") != first_sha, F.min("retrieved_at").over(day) < F.col("retrieved_at")).otherwise(
        F.coalesce(first_other < F.col("retrieved_at"), F.lit(False))
    )
    sid = F.when(earlier_other, F.date_format("retrieved_at", SNAPSHOT_TIME_FORMAT)).otherwise(F.col("__day"))
    return m.withColumn("snapshot_id", sid).drop("__day")


def snapshot_catalog(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Typed manifest rows (duplicates kept) joined to their conversion record."""
    m = with_snapshot_ids(manifest)
    lg = log.select(
        F.col("source").alias("__ls"),
        F.col("snapshot_id").alias("__lid"),
        F.col("sha256").alias("__lsha"),
        "converter_version",
        F.col("rows_total").cast("bigint").alias("rows_total"),
        F.col("rows_kept").cast("bigint").alias("rows_kept"),
        F.col("rows_dropped").cast("bigint").alias("rows_dropped"),
    )
    j = m.join(
        lg,
        (F.col("source") == F.col("__ls")) & (F.col("snapshot_id") == F.col("__lid")) & (F.col("sha256") == F.col("__lsha")),
        "left",
    )
    return j.select(
        "source",
        "snapshot_id",
        "sha256",
        "retrieved_at",
        parse_utc_timestamp("last_modified_utc").alias("last_modified"),
        F.to_date("cutoff_date", "yyyy-MM-dd").alias("cutoff_date"),
        F.col("size_bytes").cast("bigint").alias("size_bytes"),
        "local_path",
        "converter_version",
        "rows_total",
        "rows_kept",
        "rows_dropped",
        F.col("__ls").isNotNull().alias("is_converted"),
    )


def snapshot_listing(manifest: DataFrame) -> DataFrame:
    """Distinct snapshots with a 12-character hash and the newest times of their source."""
    m = with_snapshot_ids(manifest).withColumn("last_modified", parse_utc_timestamp("last_modified_utc"))
    per_snap = m.groupBy("source", "snapshot_id", "sha256").agg(F.min("retrieved_at").alias("retrieved_at"))
    per_source = m.groupBy("source").agg(
        F.max("retrieved_at").alias("newest_retrieved_at"), F.max("last_modified").alias("newest_last_modified")
    )
    return per_snap.join(per_source, "source").select(
        "source",
        "snapshot_id",
        "sha256",
        F.substring("sha256", 1, 12).alias("hash_prefix"),
        "retrieved_at",
        "newest_retrieved_at",
        "newest_last_modified",
    )


def pending_conversions(manifest: DataFrame, log: DataFrame, version: str = "2", force: bool = False) -> DataFrame:
    """Manifest snapshots that still need conversion under ``version``, with the reason."""
    snaps = with_snapshot_ids(manifest).select("source", "snapshot_id", "sha256").distinct()
    if force:
        return snaps.withColumn("reason", F.lit("forced"))
    done = log.where(F.col("converter_version") == version).select("source", "snapshot_id", "sha256").distinct()
    todo = snaps.join(done, ["source", "snapshot_id", "sha256"], "left_anti")
    logged = log.groupBy("source", "snapshot_id").agg(F.collect_set("sha256").alias("__shas"))
    j = todo.join(logged, ["source", "snapshot_id"], "left")
    reason = (
        F.when(F.col("__shas").isNull(), F.lit("never_converted"))
        .when(F.exists("__shas", lambda s: s != F.col("sha256")), F.lit("hash_changed"))
        .otherwise(F.lit("older_version"))
    )
    return j.select("source", "snapshot_id", "sha256", reason.alias("reason"))


def conversion_log_upsert(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Old log rows without an update for their snapshot, plus the updates.

    ``updates`` has ``source``, ``snapshot_id``, ``sha256``,
    ``converter_version``, ``rows_total``, ``rows_kept``, ``rows_dropped``; one
    row per snapshot.  The result has exactly one row per (source, snapshot).
    """
    keys = ["source", "snapshot_id"]
    cols = ["source", "snapshot_id", "sha256", "converter_version", "rows_total", "rows_kept", "rows_dropped"]
    old = log.join(updates.select(*keys), keys, "left_anti").select(
        "source",
        "snapshot_id",
        "sha256",
        "converter_version",
        F.col("rows_total").cast("bigint").alias("rows_total"),
        F.col("rows_kept").cast("bigint").alias("rows_kept"),
        F.col("rows_dropped").cast("bigint").alias("rows_dropped"),
        F.lit(False).alias("from_update"),
    )
    new = updates.select(*[F.col(c) for c in cols], F.lit(True).alias("from_update"))
    return old.unionByName(new)


def _age_status(ages: list[Column], warn: Column, err: Column) -> Column:
    any_null = F.lit(False)
    for a in ages:
        any_null = any_null | a.isNull()
    g = F.greatest(*ages)
    return (
        F.when(any_null, F.lit("error"))
        .when(g > err, F.lit("error"))
        .when(g > warn, F.lit("warn"))
        .otherwise(F.lit("ok"))
    )


def source_freshness(manifest: DataFrame, checks: DataFrame, now: str) -> DataFrame:
    """Per source: age of the last check and of the newest content, against family limits.

    Ages are days rounded half-even to one decimal before comparison; a missing
    age is an error.
    """
    now_ts = F.to_timestamp_ntz(F.lit(now))
    m = manifest.select(
        "source",
        parse_utc_timestamp("retrieved_at_utc").alias("__check"),
        F.coalesce(parse_utc_timestamp("last_modified_utc"), parse_utc_timestamp("retrieved_at_utc")).alias("__content"),
    )
    c = checks.select("source", parse_utc_timestamp("checked_at_utc").alias("__check"), F.lit(None).cast("timestamp_ntz").alias("__content"))
    per = m.unionByName(c).groupBy("source").agg(
        F.max("__check").alias("last_check"), F.max("__content").alias("last_content")
    )
    check_age = F.bround(days_between(now_ts, F.col("last_check")), 1)
    content_age = F.bround(days_between(now_ts, F.col("last_content")), 1)
    warn, err = family_limits(source_family("source"))
    out = per.select("source", "last_check", "last_content", check_age.alias("check_age_days"), content_age.alias("content_age_days"))
    return out.withColumn("status", _age_status([F.col("check_age_days"), F.col("content_age_days")], warn, err))


def lake_freshness(lake_tables: list[DataFrame], now: str) -> DataFrame:
    """Per lake source: newest retrieval and its unrounded age against family limits."""
    parts = [t.groupBy("_source").agg(F.max("_retrieved_at").alias("newest_retrieved_at")) for t in lake_tables]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    per = u.groupBy("_source").agg(F.max("newest_retrieved_at").alias("newest_retrieved_at"))
    age = days_between(F.to_timestamp_ntz(F.lit(now)), F.col("newest_retrieved_at"))
    warn, err = family_limits(source_family("_source"))
    status = F.when(F.col("age_days") > err, F.lit("error")).when(F.col("age_days") > warn, F.lit("warn")).otherwise(F.lit("ok"))
    return per.select("_source", "newest_retrieved_at", age.alias("age_days")).withColumn("status", status)


# -- reference SQL (DuckDB) ----------------------------------------------------
# Formulations over the log tables, used to test the jobs above.

_MANIFEST_IDS_SQL = """
    WITH m AS (
        SELECT *, strptime(retrieved_at_utc, '%Y-%m-%dT%H:%M:%SZ') AS ts, left(retrieved_at_utc, 10) AS day
        FROM snapshot_manifest
    )
    SELECT m.*, CASE WHEN EXISTS (
            SELECT 1 FROM m m2 WHERE m2.source = m.source AND m2.day = m.day AND m2.sha256 <> m.sha256 AND m2.ts < m.ts
        ) THEN strftime(m.ts, '%Y-%m-%dT%H%M%SZ') ELSE m.day END AS snapshot_id
    FROM m
"""

SNAPSHOT_CATALOG_SQL = f"""
SELECT m.source, m.snapshot_id, m.sha256, m.ts AS retrieved_at,
    strptime(m.last_modified_utc, '%Y-%m-%dT%H:%M:%SZ') AS last_modified,
    CAST(m.cutoff_date AS DATE) AS cutoff_date, CAST(m.size_bytes AS BIGINT) AS size_bytes, m.local_path,
    l.converter_version, CAST(l.rows_total AS BIGINT) AS rows_total, CAST(l.rows_kept AS BIGINT) AS rows_kept,
    CAST(l.rows_dropped AS BIGINT) AS rows_dropped, l.source IS NOT NULL AS is_converted
FROM ({_MANIFEST_IDS_SQL}) m
LEFT JOIN conversion_log l ON l.source = m.source AND l.snapshot_id = m.snapshot_id AND l.sha256 = m.sha256
"""

SNAPSHOT_LISTING_SQL = f"""
WITH m AS ({_MANIFEST_IDS_SQL}),
s AS (SELECT source, max(ts) AS newest_retrieved_at,
        max(strptime(last_modified_utc, '%Y-%m-%dT%H:%M:%SZ')) AS newest_last_modified FROM m GROUP BY source)
SELECT m.source, m.snapshot_id, m.sha256, left(m.sha256, 12) AS hash_prefix, min(m.ts) AS retrieved_at,
    s.newest_retrieved_at, s.newest_last_modified
FROM m JOIN s USING (source) GROUP BY m.source, m.snapshot_id, m.sha256, s.newest_retrieved_at, s.newest_last_modified
"""

PENDING_CONVERSIONS_SQL = f"""
WITH snaps AS (SELECT DISTINCT source, snapshot_id, sha256 FROM ({_MANIFEST_IDS_SQL}))
SELECT s.source, s.snapshot_id, s.sha256,
    CASE WHEN NOT EXISTS (SELECT 1 FROM conversion_log l WHERE l.source = s.source AND l.snapshot_id = s.snapshot_id)
            THEN 'never_converted'
         WHEN EXISTS (SELECT 1 FROM conversion_log l WHERE l.source = s.source AND l.snapshot_id = s.snapshot_id
                      AND l.sha256 <> s.sha256) THEN 'hash_changed'
         ELSE 'older_version' END AS reason
FROM snaps s
WHERE NOT EXISTS (
    SELECT 1 FROM conversion_log l WHERE l.source = s.source AND l.snapshot_id = s.snapshot_id
        AND l.sha256 = s.sha256 AND l.converter_version = '2'
)
"""

_LIMITS_SQL = """
    CASE WHEN {s} = 'rik_basic' THEN 2 WHEN {s} LIKE 'emta\\_%' ESCAPE '\\' THEN 100
         WHEN {s} = 'rik_reports_general' OR {s} LIKE 'rik\\_elements\\_%' ESCAPE '\\' THEN 40 END AS warn_days,
    CASE WHEN {s} = 'rik_basic' THEN 4 WHEN {s} LIKE 'emta\\_%' ESCAPE '\\' THEN 120
         WHEN {s} = 'rik_reports_general' OR {s} LIKE 'rik\\_elements\\_%' ESCAPE '\\' THEN 70 END AS error_days
"""

SOURCE_FRESHNESS_SQL = f"""
WITH t AS (
    SELECT source, strptime(retrieved_at_utc, '%Y-%m-%dT%H:%M:%SZ') AS chk,
        coalesce(strptime(last_modified_utc, '%Y-%m-%dT%H:%M:%SZ'), strptime(retrieved_at_utc, '%Y-%m-%dT%H:%M:%SZ')) AS content
    FROM snapshot_manifest
    UNION ALL
    SELECT source, strptime(checked_at_utc, '%Y-%m-%dT%H:%M:%SZ'), NULL FROM fetch_checks
),
g AS (
    SELECT source, max(chk) AS last_check, max(content) AS last_content,
        round_even(epoch(TIMESTAMP '2026-10-12 12:00:00' - max(chk)) / 86400.0, 1) AS check_age_days,
        round_even(epoch(TIMESTAMP '2026-10-12 12:00:00' - max(content)) / 86400.0, 1) AS content_age_days,
        {_LIMITS_SQL.format(s='source')}
    FROM t GROUP BY source
)
SELECT source, last_check, last_content, check_age_days, content_age_days,
    CASE WHEN check_age_days IS NULL OR content_age_days IS NULL THEN 'error'
         WHEN greatest(check_age_days, content_age_days) > error_days THEN 'error'
         WHEN greatest(check_age_days, content_age_days) > warn_days THEN 'warn' ELSE 'ok' END AS status
FROM g
"""

LAKE_FRESHNESS_SQL = f"""
WITH t AS (
    SELECT _source, _retrieved_at FROM tax_release_rows UNION ALL SELECT _source, _retrieved_at FROM register_rows
    UNION ALL SELECT _source, _retrieved_at FROM report_rows UNION ALL SELECT _source, _retrieved_at FROM element_rows
),
g AS (
    SELECT _source, max(_retrieved_at) AS newest_retrieved_at,
        epoch(TIMESTAMP '2026-10-12 12:00:00' - max(_retrieved_at)) / 86400.0 AS age_days,
        {_LIMITS_SQL.format(s='_source')}
    FROM t GROUP BY _source
)
SELECT _source, newest_retrieved_at, age_days,
    CASE WHEN age_days > error_days THEN 'error' WHEN age_days > warn_days THEN 'warn' ELSE 'ok' END AS status
FROM g
"""
