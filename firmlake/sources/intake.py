"""Intake of landed downloads: routing, transfer check, content hash, new-or-unchanged, snapshot ids.

File bodies stay on the executors: each is hashed and measured where it is
read, and only ``(file_id, source, sha256, size)`` travel through shuffles.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlake.sources.manifest import FRESHNESS_LIMITS, SNAPSHOT_TIME_FORMAT, family_limits, source_family, with_snapshot_ids

# The ZIP member count runs on executors; ship this module's code with the
# tasks so workers need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def choose_sources(files: DataFrame, families: Sequence[str] | None, element_years: Sequence[int] | None = None) -> DataFrame:
    """Rows whose ``source`` is of the given families (all if None) and, for element files, fiscal years.

    An unknown family is an error.
    """
    unknown = set(families or ()) - FRESHNESS_LIMITS.keys()
    if unknown:
        raise ValueError(f"unknown source families: {', '.join(sorted(unknown))}; known are {', '.join(FRESHNESS_LIMITS)}")
    family = source_family("source")
    if families is not None:
        files = files.where(family.isin(*families))
    if element_years is not None:
        files = files.where((family != "rik_elements") | element_year("source").isin(*element_years))
    return files


def element_year(source: str) -> F.Column:
    """Fiscal year in the name of an element file's source."""
    return F.nullif(F.regexp_extract(source, r"^rik_elements_(\d+)$", 1), F.lit("")).cast("int")


def source_routing(landed: DataFrame) -> DataFrame:
    """Family, delimiter, element year, privacy rule and freshness limits per landed file."""
    fam = source_family("source")
    warn, err = family_limits(fam)
    return landed.select(
        "file_id",
        "source",
        fam.alias("family"),
        F.when(fam == "emta", F.lit(",")).otherwise(F.lit(";")).alias("delimiter"),
        element_year("source").alias("element_year"),
        F.coalesce(fam.isin("emta", "rik_basic"), F.lit(False)).alias("has_privacy_rule"),
        warn.alias("warn_days"),
        err.alias("error_days"),
    )


def measured(landed: DataFrame) -> DataFrame:
    """Landed files without their bodies: size, completeness and hash of complete ones.

    A transfer is complete when no length was declared or the declared length
    equals the body's byte length.
    """
    size = F.length("content").cast("bigint")
    declared = F.col("content_length").try_cast("bigint")
    complete = F.col("content_length").isNull() | F.coalesce(declared == size, F.lit(False))
    return landed.select(
        "file_id",
        "source",
        "url",
        "retrieved_at",
        "last_modified",
        "content_length",
        size.alias("size_bytes"),
        complete.alias("is_complete"),
        F.when(complete, F.sha2("content", 256)).alias("sha256"),
    )


def snapshot_intake(landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Label each landed file ``incomplete``, ``new`` or ``unchanged``; give new content an id.

    Every file reports its byte length; an incomplete one has no hash and no
    snapshot id.  Content is unchanged when its (source, sha256) is already in the manifest or
    in an earlier complete landed file.  A new file's id is its retrieval date,
    or its retrieval time when its source already has a snapshot that day.
    """
    return label_files(measured(landed), manifest)


def label_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """:func:`snapshot_intake` on already measured files (no bodies needed)."""
    known = manifest.select("source", "sha256").distinct().withColumn("__known", F.lit(True))
    days = (
        manifest.select("source", F.substring("retrieved_at_utc", 1, 10).alias("__day"))
        .distinct()
        .withColumn("__day_taken", F.lit(True))
    )
    # One source's fetches of one content: small windows.
    content = Window.partitionBy("source", "sha256").orderBy("retrieved_at", "file_id")
    f = files.join(known, ["source", "sha256"], "left").withColumn(
        "__first", F.when(F.col("is_complete"), F.row_number().over(content) == 1)
    )
    result = (
        F.when(~F.col("is_complete"), F.lit("incomplete"))
        .when(F.col("__known") | ~F.col("__first"), F.lit("unchanged"))
        .otherwise(F.lit("new"))
    )
    f = f.withColumn("result", result).withColumn("__day", F.date_format("retrieved_at", "yyyy-MM-dd"))
    f = f.join(days, ["source", "__day"], "left")
    new_rank = F.row_number().over(Window.partitionBy("source", "__day", "result").orderBy("retrieved_at", "file_id"))
    f = f.withColumn("__rank", new_rank)
    sid = F.when(
        F.col("result") == "new",
        F.when(F.col("__day_taken").isNull() & (F.col("__rank") == 1), F.col("__day")).otherwise(
            F.date_format("retrieved_at", SNAPSHOT_TIME_FORMAT)
        ),
    )
    return f.select("file_id", "source", "result", "sha256", "size_bytes", sid.alias("snapshot_id"))


def http_date(c: str) -> F.Column:
    """Parse an HTTP date such as ``Wed, 14 Oct 2026 11:29:00 GMT``; NULL when it does not parse."""
    no_day = F.regexp_replace(F.col(c), r"^[A-Za-z]{3},\s*", "")
    return F.try_to_timestamp(no_day, F.lit("d MMM yyyy HH:mm:ss 'GMT'"))


def cutoff_date(url: str) -> F.Column:
    """The publisher's cut-off in a file name such as ``reports_31082026.zip``, if it is a real date."""
    digits = F.nullif(F.regexp_extract(url, r"_(\d{8})\.[A-Za-z]+$", 1), F.lit(""))
    return F.to_date(F.try_to_timestamp(digits, F.lit("ddMMyyyy")))


def cutoff_of(source: str, url: str) -> F.Column:
    """The cut-off in a file's name; tax files are named after their release date, which is none."""
    return F.when(~F.col(source).startswith("emta"), cutoff_date(url))


def manifest_rows_for(intake: DataFrame, landed: DataFrame) -> DataFrame:
    """Manifest rows to append for newly stored content (one per new file)."""
    meta = landed.select("file_id", "url", "retrieved_at", "last_modified", "content_length")
    new = intake.where(F.col("result") == "new").join(meta, "file_id")
    return new.select(
        "source",
        "url",
        F.date_format("retrieved_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("retrieved_at_utc"),
        F.date_format(http_date("last_modified"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("last_modified_utc"),
        cutoff_of("source", "url").cast("string").alias("cutoff_date"),
        F.col("size_bytes").cast("string").alias("size_bytes"),
        "content_length",
        "sha256",
        F.concat_ws("/", "source", "snapshot_id").alias("local_path"),
    )


def check_rows_for(intake: DataFrame, landed: DataFrame) -> DataFrame:
    """Check-log rows: one per complete fetch, new or unchanged."""
    meta = landed.select("file_id", "url", "retrieved_at")
    done = intake.where(F.col("result") != "incomplete").join(meta, "file_id")
    return done.select(
        F.date_format("retrieved_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("checked_at_utc"),
        "source",
        "url",
        "result",
        "sha256",
        F.col("size_bytes").cast("string").alias("size_bytes"),
        F.concat_ws("/", "source", "sha256").alias("local_path"),
    )


def snapshot_verification(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """:func:`verify_files` where the store holds the complete landed files of each (source, sha256)."""
    files = measured(landed).where("is_complete").select("source", "sha256", "size_bytes").distinct()
    return verify_files(manifest, files.withColumn("is_intact", F.lit(True)))


def verify_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Manifest rows with a problem: duplicates, and the first of missing, wrong size, wrong hash.

    ``files`` has one row per stored (source, sha256) with ``size_bytes`` and
    ``is_intact``, whether the content still has that hash.
    """
    m = manifest.select("source", "sha256", "local_path", "retrieved_at_utc", "size_bytes")
    nth = F.row_number().over(Window.partitionBy("source", "sha256").orderBy("retrieved_at_utc", "local_path"))
    held = files.select("source", "sha256", F.col("size_bytes").alias("__size"), F.col("is_intact").alias("__intact"))
    j = m.withColumn("__n", nth).join(held, ["source", "sha256"], "left")
    content_problem = (
        F.when(F.col("__intact").isNull(), F.lit("missing"))
        .when(F.col("__size") != F.col("size_bytes").try_cast("bigint"), F.lit("wrong_size"))
        .when(~F.col("__intact"), F.lit("wrong_hash"))
    )
    problems = F.array_compact(F.array(F.when(F.col("__n") > 1, F.lit("duplicate_entry")), content_problem))
    return j.select("source", "sha256", "local_path", "retrieved_at_utc", F.explode(problems).alias("problem"))


def count_zip_members(content: bytes | None) -> int | None:
    """File members of a ZIP archive, directories ignored; None when unreadable."""
    if content is None:
        return None
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            return sum(1 for i in z.infolist() if not i.is_dir())
    except (zipfile.BadZipFile, OSError, ValueError, EOFError):
        return None


@F.pandas_udf(T.IntegerType())
def _zip_members(content: pd.Series) -> pd.Series:
    return content.map(count_zip_members).astype("Int32")


def zip_member_check(landed: DataFrame) -> DataFrame:
    """ZIP archives (content starting with ``PK``) that do not hold exactly one file."""
    zips = landed.where(F.hex(F.substring("content", 1, 2)) == "504B")
    counted = zips.select("file_id", "source", _zip_members("content").alias("n_members"))
    reason = (
        F.when(F.col("n_members").isNull(), F.lit("unreadable"))
        .when(F.col("n_members") == 0, F.lit("no_member"))
        .when(F.col("n_members") > 1, F.lit("several_members"))
    )
    return counted.withColumn("reason", reason).where(F.col("reason").isNotNull())


__all__ = [
    "check_rows_for",
    "count_zip_members",
    "manifest_rows_for",
    "measured",
    "snapshot_intake",
    "snapshot_verification",
    "source_routing",
    "with_snapshot_ids",
    "zip_member_check",
]


# -- reference SQL (DuckDB) ----------------------------------------------------
# Formulations over the landed files and the manifest, used in tests.

SOURCE_ROUTING_SQL = """
SELECT file_id, source,
    CASE WHEN starts_with(source, 'rik_elements_') THEN 'rik_elements' WHEN starts_with(source, 'emta_') THEN 'emta'
         WHEN source IN ('rik_basic', 'rik_reports_general') THEN source END AS family,
    CASE WHEN starts_with(source, 'emta_') THEN ',' ELSE ';' END AS delimiter,
    CASE WHEN starts_with(source, 'rik_elements_') THEN TRY_CAST(substr(source, 14) AS INTEGER) END AS element_year,
    coalesce(starts_with(source, 'emta_') OR source = 'rik_basic', false) AS has_privacy_rule,
    CASE WHEN source = 'rik_basic' THEN 2 WHEN starts_with(source, 'emta_') THEN 100
         WHEN source = 'rik_reports_general' OR starts_with(source, 'rik_elements_') THEN 40 END AS warn_days,
    CASE WHEN source = 'rik_basic' THEN 4 WHEN starts_with(source, 'emta_') THEN 120
         WHEN source = 'rik_reports_general' OR starts_with(source, 'rik_elements_') THEN 70 END AS error_days
FROM landed_files
"""

_MEASURED_SQL = """
    SELECT file_id, source, retrieved_at, octet_length(content) AS size_bytes,
        content_length IS NULL OR coalesce(TRY_CAST(content_length AS BIGINT) = octet_length(content), false) AS is_complete,
        sha256(content) AS sha
    FROM landed_files
"""

SNAPSHOT_INTAKE_SQL = f"""
WITH f AS ({_MEASURED_SQL}),
lab AS (
    SELECT f.*,
        CASE WHEN NOT is_complete THEN 'incomplete'
             WHEN EXISTS (SELECT 1 FROM snapshot_manifest m WHERE m.source = f.source AND m.sha256 = f.sha)
               OR EXISTS (SELECT 1 FROM f f2 WHERE f2.is_complete AND f2.source = f.source AND f2.sha = f.sha
                          AND (f2.retrieved_at < f.retrieved_at OR (f2.retrieved_at = f.retrieved_at AND f2.file_id < f.file_id)))
             THEN 'unchanged' ELSE 'new' END AS result
    FROM f
)
SELECT file_id, source, result, CASE WHEN is_complete THEN sha END AS sha256, size_bytes,
    CASE WHEN result = 'new' THEN
        CASE WHEN EXISTS (SELECT 1 FROM snapshot_manifest m WHERE m.source = lab.source
                          AND left(m.retrieved_at_utc, 10) = strftime(lab.retrieved_at, '%Y-%m-%d'))
               OR EXISTS (SELECT 1 FROM lab l2 WHERE l2.result = 'new' AND l2.source = lab.source
                          AND strftime(l2.retrieved_at, '%Y-%m-%d') = strftime(lab.retrieved_at, '%Y-%m-%d')
                          AND (l2.retrieved_at < lab.retrieved_at OR (l2.retrieved_at = lab.retrieved_at AND l2.file_id < lab.file_id)))
             THEN strftime(lab.retrieved_at, '%Y-%m-%dT%H%M%SZ') ELSE strftime(lab.retrieved_at, '%Y-%m-%d') END
    END AS snapshot_id
FROM lab
"""

SNAPSHOT_VERIFICATION_SQL = f"""
WITH f AS (SELECT * FROM ({_MEASURED_SQL}) WHERE is_complete),
store AS (
    SELECT source, sha, size_bytes FROM (
        SELECT *, row_number() OVER (PARTITION BY source, sha ORDER BY retrieved_at, file_id) AS rn FROM f
    ) WHERE rn = 1
),
m AS (
    SELECT *, row_number() OVER (PARTITION BY source, sha256 ORDER BY retrieved_at_utc, local_path) AS n
    FROM snapshot_manifest
),
j AS (SELECT m.*, s.sha AS s_sha, s.size_bytes AS s_size FROM m LEFT JOIN store s ON s.source = m.source AND s.sha = m.sha256)
SELECT source, sha256, local_path, retrieved_at_utc, 'duplicate_entry' AS problem FROM j WHERE n > 1
UNION ALL
SELECT source, sha256, local_path, retrieved_at_utc,
    CASE WHEN s_sha IS NULL THEN 'missing' WHEN s_size <> TRY_CAST(size_bytes AS BIGINT) THEN 'wrong_size' END
FROM j WHERE s_sha IS NULL OR s_size <> TRY_CAST(size_bytes AS BIGINT)
"""
