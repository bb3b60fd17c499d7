"""Streaming versions of the main derivations.

Each job reads its lake table as a file stream, processes every available file
(``availableNow``), and returns a batch DataFrame of the current result.  State
lives under the session's checkpoint folder (see :func:`state_dir`), so calling
a job again resumes from its checkpoint: files already processed are not read
again and nothing is counted twice.

* Latest appearance and element resolution keep their partial aggregates in
  Spark's state store (``groupBy().agg()`` in update mode); updated groups are
  appended per batch and the newest version of each group is read back.  Both
  aggregates are order-insensitive, so files may arrive in any order.
* Revisions carry each company-quarter's last appearance from batch to batch
  and emit only the new rows' revisions (rows arrive in retrieval order).
* The register history and the sector panel depend on the whole calendar of
  snapshots (a late snapshot can split earlier versions), so each batch appends
  its rows and the result is rebuilt from everything received so far.
* Landed-file intake labels each file once, against the manifest and every
  file labelled before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.operators.conflicts import resolution, resolved_value
from firmlake.operators.latest import top_per_key
from firmlake.operators.sequence import DEFAULT_HOT_THRESHOLD
from firmlake.plans import marts, register, reports, staging, tax
from firmlake.sources import intake
from firmlake.sources.lake import read_table
from firmlake.streaming.common import BatchLog, run_to_end, state_dir, stream_table

WINNER_COLUMNS = (
    "taxpayer_type",
    "state_taxes",
    "labour_taxes",
    "turnover",
    "employees",
    "release_date",
    "_retrieved_at",
    "_source_row",
    "_source",
    "_snapshot_id",
)


def _empty(spark: SparkSession, schema) -> DataFrame:
    """An empty table of ``schema``, for a stream that has received nothing yet."""
    return spark.createDataFrame([], schema)


def _published_quarters(rows: DataFrame) -> DataFrame:
    return tax.quarters_all_releases(staging.stage_taxpayer_years(rows)).where(F.col("is_published"))


# -- latest appearance -----------------------------------------------------------
def tax_release_stream_latest(
    spark: SparkSession, root: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Latest published value per company-quarter, maintained as tax rows stream in.

    The state store keeps, per key, the winning row (``max_by`` over the
    appearance order) and the row count; both merge in any arrival order, so an
    older release arriving late never overrides a newer value.
    """
    state = state or state_dir(spark, "tax_release_stream_latest", root)
    updates = BatchLog(spark, f"{state}/updates")
    pub = _published_quarters(stream_table(spark, root, "tax_release_rows", max_files_per_trigger))
    agg = pub.groupBy(*tax.QUARTER_KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in WINNER_COLUMNS]), F.struct(*[F.col(c) for c in tax.APPEARANCE_ORDER])).alias("w"),
        F.count(F.lit(1)).alias("n_releases_seen"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch_id, batch)

    run_to_end(
        agg.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint").foreachBatch(sink)
    )
    log = updates.read()
    if log is None:
        # Nothing received yet: an empty log of the same shape.
        return latest_from_updates(_empty(spark, agg.withColumn("batch", F.lit(0).cast("long")).schema))
    return latest_from_updates(log)


def latest_from_updates(log: DataFrame) -> DataFrame:
    """Newest update per company-quarter, with ``is_in_latest_release`` per tax year."""
    cur = log.groupBy(*tax.QUARTER_KEY).agg(F.max_by(F.struct("w", "n_releases_seen"), "batch").alias("u"))
    cur = cur.select(*tax.QUARTER_KEY, "u.w.*", "u.n_releases_seen")
    # The greatest winning release of a year is the greatest published release of
    # that year; one row per tax year, broadcast back.
    newest = F.broadcast(cur.groupBy("tax_year").agg(F.max("release_date").alias("__newest")))
    return cur.join(newest, "tax_year").select(
        *tax.QUARTER_KEY,
        "taxpayer_type",
        "state_taxes",
        "labour_taxes",
        "turnover",
        "employees",
        F.col("release_date").alias("value_release_date"),
        (F.col("release_date") == F.col("__newest")).alias("is_in_latest_release"),
        "n_releases_seen",
    )


# -- revisions ---------------------------------------------------------------------
REVISION_COLUMNS = (
    "registry_code",
    "tax_year",
    "quarter",
    "metric",
    "previous_release_date",
    "release_date",
    "previous_value",
    "value",
    "revision_kind",
    "delta",
    "_snapshot_id",
    "_source_row",
)


def tax_revision_stream(
    spark: SparkSession,
    root: str,
    state: str | None = None,
    max_files_per_trigger: int | None = None,
    hot_threshold: int = DEFAULT_HOT_THRESHOLD,
) -> DataFrame:
    """Revisions emitted as tax rows stream in, each exactly once.

    Each batch is unioned with the previous batch's last appearance per
    company-quarter (the carried state), revisions are derived with the batch
    operator, and only those of the new rows are appended.  The carried state
    of batch ``n`` is derived from that of ``n - 1`` only, so a replayed batch
    gives the same rows.
    """
    state = state or state_dir(spark, "tax_revision_stream", root)
    out = BatchLog(spark, f"{state}/revisions")
    tails = BatchLog(spark, f"{state}/last_appearance")
    rows = stream_table(spark, root, "tax_release_rows", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if out.is_committed(batch_id) and tails.is_committed(batch_id):
            return
        new = tax.quarters_all_releases(staging.stage_taxpayer_years(batch)).withColumn("__new", F.lit(True))
        prev = tails.latest_before(batch_id)
        both = new if prev is None else new.unionByName(prev.withColumn("__new", F.lit(False)))
        revs = tax.tax_revisions(both.drop("__new"), hot_threshold)
        # Only rows of this batch: the carried rows' own revisions were emitted before.
        row_key = ["registry_code", "tax_year", "quarter", "_snapshot_id", "_source_row"]
        mine = new.where("is_published").select(*row_key).distinct()
        emitted = revs.join(mine, row_key, "left_semi")
        out.write(batch_id, emitted.select(*REVISION_COLUMNS))
        last = top_per_key(
            both.where("is_published").drop("__new"), keys=list(tax.QUARTER_KEY), order=list(tax.APPEARANCE_ORDER)
        )
        tails.write(batch_id, last)

    run_to_end(rows.writeStream.option("checkpointLocation", f"{state}/checkpoint").foreachBatch(sink))
    log = out.read()
    if log is None:
        return spark.createDataFrame([], revisions_schema(spark, root))
    return log.drop("batch")


def revisions_schema(spark: SparkSession, root: str):
    return tax.tax_revisions(tax.quarters_all_releases(staging.stage_taxpayer_years(read_table(spark, root, "tax_release_rows")))).select(
        *REVISION_COLUMNS
    ).schema


# -- element resolution -------------------------------------------------------------
def element_stream_resolution(
    spark: SparkSession, root: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Resolved report elements, maintained as element snapshots stream in.

    The state store keeps count, min and max per (report, element, release);
    those merge in any order, and the newest release of each report is chosen
    when the result is read, so a newer release replaces all earlier rows.
    """
    state = state or state_dir(spark, "element_stream_resolution", root)
    updates = BatchLog(spark, f"{state}/updates")
    el = staging.stage_report_elements(stream_table(spark, root, "element_rows", max_files_per_trigger)).where(
        F.col("table_name") != reports.PDF
    )
    agg = el.groupBy("report_id", "element_code", "_retrieved_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        updates.write(batch_id, batch)

    run_to_end(
        agg.writeStream.outputMode("update").option("checkpointLocation", f"{state}/checkpoint").foreachBatch(sink)
    )
    log = updates.read()
    if log is None:
        log = _empty(spark, agg.withColumn("batch", F.lit(0).cast("long")).schema)
    keys = ["report_id", "element_code", "_retrieved_at"]
    cur = log.groupBy(*keys).agg(F.max_by(F.struct("n_rows", "min_value", "max_value"), "batch").alias("u")).select(
        *keys, "u.*"
    )
    newest = cur.groupBy("report_id").agg(F.max("_retrieved_at").alias("__newest"))
    kept = cur.join(newest, "report_id").where(F.col("_retrieved_at") == F.col("__newest"))
    n, lo, hi = F.col("n_rows"), F.col("min_value"), F.col("max_value")
    return kept.select(
        F.col("report_id").alias("element_report_id"),
        "element_code",
        resolved_value(n, lo, hi).alias("value"),
        resolution(n, lo, hi).alias("resolution"),
        "n_rows",
        "min_value",
        "max_value",
    )


# -- register history ------------------------------------------------------------------
STREAM_HISTORY_COLUMNS = (
    "registry_code",
    "version_number",
    "valid_from",
    "valid_to",
    "is_current",
    "is_present",
    "company_name",
    "status_code",
    "status_name",
    "n_snapshots_observed",
)


def register_stream_history(
    spark: SparkSession, root: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Type 2 register history kept current as snapshot rows stream in, late ones included.

    Each batch's staged rows are appended; the history is rebuilt from all rows
    received so far, because a late snapshot changes the calendar that every
    company's versions are cut on.
    """
    state = state or state_dir(spark, "register_stream_history", root)
    received = BatchLog(spark, f"{state}/staged")
    rows = stream_table(spark, root, "register_rows", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        received.write(batch_id, staging.stage_companies(batch))

    run_to_end(rows.writeStream.option("checkpointLocation", f"{state}/checkpoint").foreachBatch(sink))
    got = received.read()
    companies = staging.stage_companies(_empty(spark, rows.schema)) if got is None else got.drop("batch")
    cal = register.observation_calendar(companies)
    return register.register_history(register.sightings(companies, cal)).select(*STREAM_HISTORY_COLUMNS)


# -- landed-file intake ------------------------------------------------------------------
def landed_file_stream_intake(
    spark: SparkSession, root: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Label each landed file once as it arrives: incomplete, new or unchanged, with a snapshot id.

    A batch is labelled together with every file labelled before it (their
    hashes and labels are kept, not their bodies) and against the manifest;
    manifest rows are appended for new content only.
    """
    state = state or state_dir(spark, "landed_file_stream_intake", root)
    labelled = BatchLog(spark, f"{state}/labelled")
    appended = BatchLog(spark, f"{state}/manifest_rows")
    manifest = read_table(spark, root, "snapshot_manifest")
    files = stream_table(spark, root, "landed_files", max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        if labelled.is_committed(batch_id) and appended.is_committed(batch_id):
            return
        prior = labelled.latest_before(batch_id)
        measured = intake.measured(batch)
        if prior is not None:
            measured = measured.unionByName(prior.drop("result", "snapshot_id"))
        labels = intake.label_files(measured, manifest)
        ids = batch.select("file_id")
        mine = labels.join(ids, "file_id", "left_semi")
        appended.write(batch_id, intake.manifest_rows_for(mine, batch))
        # Carry every labelled file forward (hash and label, not the body).
        carried = measured.join(labels.select("file_id", "result", "snapshot_id"), "file_id")
        labelled.write(batch_id, carried)

    run_to_end(files.writeStream.option("checkpointLocation", f"{state}/checkpoint").foreachBatch(sink))
    last = labelled.latest()
    if last is None:
        return intake.label_files(intake.measured(_empty(spark, files.schema)), manifest)
    return last.select("file_id", "source", "result", "sha256", "size_bytes", "snapshot_id")


# -- sector panel --------------------------------------------------------------------------
def sector_panel_stream(
    spark: SparkSession, root: str, state: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sector x region x quarter panel kept current as tax releases and register snapshots arrive.

    Both streams append what they receive; the panel is rebuilt from the rows
    received so far with the batch plan, so it always equals the batch panel
    over the same rows.
    """
    state = state or state_dir(spark, "sector_panel_stream", root)
    tax_rows = BatchLog(spark, f"{state}/tax_rows")
    reg_rows = BatchLog(spark, f"{state}/register_rows")

    def keep(log: BatchLog):
        def sink(batch: DataFrame, batch_id: int) -> None:
            log.write(batch_id, batch)

        return sink

    run_to_end(
        stream_table(spark, root, "tax_release_rows", max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{state}/checkpoint_tax")
        .foreachBatch(keep(tax_rows))
    )
    run_to_end(
        stream_table(spark, root, "register_rows", max_files_per_trigger)
        .writeStream.option("checkpointLocation", f"{state}/checkpoint_register")
        .foreachBatch(keep(reg_rows))
    )
    got_tax, got_reg = tax_rows.read(), reg_rows.read()
    raw_tax = _empty(spark, stream_table(spark, root, "tax_release_rows").schema) if got_tax is None else got_tax.drop("batch")
    raw_reg = _empty(spark, stream_table(spark, root, "register_rows").schema) if got_reg is None else got_reg.drop("batch")
    staged_tax = staging.stage_taxpayer_years(raw_tax)
    companies = staging.stage_companies(raw_reg)
    sections = read_table(spark, root, "activity_sections")
    latest = tax.company_quarters(tax.quarters_latest(tax.quarters_all_releases(staged_tax)))
    attrs = tax.company_attributes(staged_tax, sections).where(F.col("taxpayer_type") == tax.COMPANY)
    history = register.register_history(register.sightings(companies, register.observation_calendar(companies)))
    facts = marts.company_quarter_facts(latest, attrs, history)
    return marts.sector_region_quarter(facts, sections)


# -- reference SQL (DuckDB) ----------------------------------------------------
# After every row has arrived, each stream equals its batch counterpart; these
# project the batch reference SQL onto the stream's columns.


def _reference_sql() -> dict[str, str]:
    from firmlake.plans.reports import ELEMENT_VALUES_SQL

    latest_cols = (
        "registry_code, tax_year, quarter, taxpayer_type, state_taxes, labour_taxes, turnover, employees, "
        "value_release_date, is_in_latest_release, n_releases_seen"
    )
    return {
        "tax_release_stream_latest": f"SELECT {latest_cols} FROM quarters_latest",
        "tax_revision_stream": f"SELECT {', '.join(REVISION_COLUMNS)} FROM tax_revisions",
        "element_stream_resolution": "SELECT element_report_id, element_code, value, resolution, n_rows, min_value, max_value "
        f"FROM ({ELEMENT_VALUES_SQL})",
        "register_stream_history": f"SELECT {', '.join(STREAM_HISTORY_COLUMNS)} FROM register_history",
    }


_SQL = _reference_sql()
TAX_RELEASE_STREAM_LATEST_SQL = _SQL["tax_release_stream_latest"]
TAX_REVISION_STREAM_SQL = _SQL["tax_revision_stream"]
ELEMENT_STREAM_RESOLUTION_SQL = _SQL["element_stream_resolution"]
REGISTER_STREAM_HISTORY_SQL = _SQL["register_stream_history"]
