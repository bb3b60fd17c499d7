"""Whole-warehouse runs: publish, build, scheduled refresh and full rebuild.

Each run writes only new version folders (see ``firmlake.sources.publish``), so
a run that stops half-way leaves every reader on the previous version, and a
rerun over the same downloads finds nothing new to add.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlake.plans import history_state, quality
from firmlake.plans.warehouse import Warehouse
from firmlake.session import materialize, small
from firmlake.sources import convert, intake, manifest, store
from firmlake.sources.headers import SOURCE_PREFIX, lake_table_of, with_lake_names
from firmlake.sources.lake import Lake, lake_index, read_table
from firmlake.sources.publish import Publication, latest_version, read_log, write_log

PUBLISHED_TABLES = (
    "company_quarter_facts",
    "annual_fundamentals",
    "company_dimension",
    "register_history",
    "join_coverage",
    "tax_vs_annual_report",
    "sector_region_quarter",
    "sector_fundamentals_year",
    "revisions_summary",
    "snapshot_catalog",
    "activity_sections",
)

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType()), T.StructField("published", T.BooleanType())]
)
STEP_SCHEMA = T.StructType(
    [T.StructField("step", T.StringType()), T.StructField("n_rows", T.LongType()), T.StructField("detail", T.StringType())]
)
CHECK_SCHEMA = "layer string, table_name string, check_name string, column_name string, n_violations long, passes boolean"
# Columns of the logs that runs keep as text CSV.
LOGS = {
    "manifest": [
        "source",
        "url",
        "retrieved_at_utc",
        "last_modified_utc",
        "cutoff_date",
        "size_bytes",
        "content_length",
        "sha256",
        "local_path",
        "snapshot_id",
    ],
    "fetch_checks": ["checked_at_utc", "source", "url", "result", "sha256", "size_bytes", "local_path"],
    "conversion_log": ["source", "snapshot_id", "sha256", "converter_version", "rows_total", "rows_kept", "rows_dropped"],
    "set_aside": ["source", "snapshot_id", "sha256", "reason", "converter_version"],
}

# Stored bytes that one task converts.
BYTES_PER_TASK = 8_000_000

# Marts whose change a refresh reports, with their keys.
IMPACT_KEYS = {
    "company_quarter_facts": ["registry_code", "tax_year", "quarter"],
    "sector_region_quarter": ["year_quarter", "section_code", "region_group", "county"],
    "register_history": ["registry_code", "version_number"],
    "annual_fundamentals": ["registry_code", "fiscal_year"],
}


def mart_tables(w: Warehouse, catalog: DataFrame) -> dict[str, DataFrame]:
    """The tables published together, by name."""
    by_name = {
        "snapshot_catalog": catalog,
        "activity_sections": w.sections,
    }
    return {name: by_name[name] if name in by_name else getattr(w, name) for name in PUBLISHED_TABLES}


def _passes(checks: DataFrame) -> bool:
    return bool(checks.agg(F.bool_and("passes").alias("ok")).first()["ok"])


def write_marts(w: Warehouse, catalog: DataFrame, base: str) -> Publication:
    """Write all marts into a new version that is not visible yet.

    ``w`` then reads what was written: each mart derives from the files of
    earlier ones, and checks see exactly what would be published.
    """
    new = Publication(w.spark, base)
    w.write_shared(("staged_tax_years", "company_attributes", "quarters_latest", "annual_reports_latest", "element_values"))
    for name in ("register_history", "company_quarter_facts", "annual_fundamentals", "join_coverage"):
        setattr(w, name, new.write(name, getattr(w, name)))
    for name, df in mart_tables(w, catalog).items():
        if name not in new.counts:
            written = new.write(name, df)
            if name not in ("snapshot_catalog", "activity_sections"):
                setattr(w, name, written)
    return new


def publish_marts(w: Warehouse, catalog: DataFrame, base: str) -> DataFrame:
    """Write all mart tables as one version, make it visible if the gate passes, and report row counts.

    On failure the new tables are discarded and the previous version stays readable.
    """
    new = write_marts(w, catalog, base)
    ok = _passes(quality.publication_gate(w))
    new.release() if ok else new.discard()
    return w.spark.createDataFrame([(name, int(new.counts[name]), ok) for name in PUBLISHED_TABLES], SUMMARY_SCHEMA)


def warehouse_build(w: Warehouse, catalog: DataFrame, base: str, keep: str | None = None) -> DataFrame:
    """Write all marts, run every contract on them, publish if all pass; returns each check and the outcome.

    The mart ``keep`` stays readable in ``w`` even if publication is blocked.
    """
    new = write_marts(w, catalog, base)
    if keep:
        w.write_shared([keep])
    # One row per check; all checks in one plan would take the driver more memory than the data.
    parts = quality.contract_checks(w)
    report = w.spark.createDataFrame([row for part in parts for row in part.collect()], CHECK_SCHEMA)
    ok = _passes(report)
    new.release() if ok else new.discard()
    outcome = w.spark.createDataFrame([("publish", "all marts", "published", None, int(not ok), ok)], report.schema)
    return report.unionByName(outcome)


def _steps(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, STEP_SCHEMA)


def _log(spark: SparkSession, root: str, state: str, name: str) -> DataFrame:
    """A log as last written below ``state``, else the one that came with the lake tables in ``root``."""
    version = latest_version(spark, f"{state}/{name}")
    if version:
        return read_log(spark, f"{version}/table", LOGS[name])
    table = {"manifest": "snapshot_manifest", "set_aside": None}.get(name, name)
    if table is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in LOGS[name]))
    return read_table(spark, root, table)


def _state_tables(spark: SparkSession, root: str, state: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Manifest, check log and conversion log as last written below ``state``."""
    return tuple(_log(spark, root, state, name) for name in ("manifest", "fetch_checks", "conversion_log"))


def store_files(spark: SparkSession, landed: DataFrame, root: str, state: str) -> DataFrame:
    """Log every complete fetch and store new content with its manifest row; returns the label of each file."""
    man, checks, _ = _state_tables(spark, root, state)
    # Written to the shared checkpoint folder: every later step sees one labelling.
    took = materialize(intake.snapshot_intake(landed, man))
    new = took.where("result = 'new'")
    folder = F.concat(F.lit("downloads/source="), "source", F.lit("/sha256="), "sha256")
    new_rows = intake.manifest_rows_for(took, landed).withColumn("local_path", folder)
    new_rows = new_rows.join(new.select("source", "sha256", "snapshot_id"), ["source", "sha256"])
    known = man.select("source", "sha256", "local_path").unionByName(new_rows.select("source", "sha256", "local_path"))
    paths = known.groupBy("source", "sha256").agg(F.min("local_path").alias("local_path"))
    new_checks = intake.check_rows_for(took, landed).join(checks, ["checked_at_utc", "source", "url"], "left_anti")
    new_checks = new_checks.drop("local_path").join(paths, ["source", "sha256"])
    if not new_checks.isEmpty():
        write_log(spark, checks.unionByName(new_checks, allowMissingColumns=True).select(LOGS["fetch_checks"]), f"{state}/fetch_checks")
    store.keep_files(spark, landed, f"{state}/downloads")
    if not new.isEmpty():
        # Ids are kept with the rows: a file that lands late changes none given before.
        stored = manifest.with_snapshot_ids(man).unionByName(new_rows, allowMissingColumns=True)
        write_log(spark, stored.select(LOGS["manifest"]), f"{state}/manifest")
    return took


def _with_output(spark: SparkSession, root: str, state: str, log: DataFrame, stored: DataFrame) -> DataFrame:
    """Log rows, without those whose file is ``stored`` but whose rows are nowhere in the lake.

    Only stored snapshots can be converted again, so only theirs are looked for: first in
    the index, then in the lake tables of ``root``.
    """
    keys = ["source", "snapshot_id"]
    doubtful = log.where("cast(rows_kept as bigint) > 0").join(stored, ["source", "sha256"], "left_semi")
    doubtful = materialize(doubtful.select(keys).join(lake_index(spark, f"{state}/lake"), keys, "left_anti"))
    if doubtful.isEmpty():
        return log
    tables = [read_table(spark, root, t).select(F.col("_source").alias("source"), F.col("_snapshot_id").alias("snapshot_id")) for t in SOURCE_PREFIX]
    held = reduce(DataFrame.union, [t.join(small(doubtful), keys, "left_semi") for t in tables]).distinct()
    return log.join(doubtful.join(held, keys, "left_anti"), keys, "left_anti")


def convert_pending(
    spark: SparkSession,
    root: str,
    state: str,
    force: bool = False,
    version: str = convert.CONVERTER_VERSION,
    families: Sequence[str] | None = None,
    element_years: Sequence[int] | None = None,
) -> int:
    """Convert the stored snapshots that the log lacks (all with ``force``); returns how many.

    Files come from the store alone, so nothing is lost when the landing area is
    emptied.  Each is checked against its hash before use.  Damaged files and
    those that cannot be converted are named in ``set_aside`` and stay where they are; the
    latter are left alone until the converter changes, the former until the
    same content lands again.  Of different contents with one snapshot id, the
    latest counts.  The log is written last: a run that stops before
    converts the same snapshots again and replaces what it had written.
    """
    man, _, log = _state_tables(spark, root, state)
    man = manifest.with_snapshot_ids(intake.choose_sources(man, families, element_years))
    keys = ["source", "snapshot_id", "sha256"]
    contents = man.groupBy(keys).agg(F.min("retrieved_at").alias("retrieved_at"), F.min("url").alias("url"))
    rest = F.struct("sha256", "retrieved_at", "url")
    contents = contents.groupBy("source", "snapshot_id").agg(F.max_by(rest, F.struct("retrieved_at", "sha256")).alias("f"))
    contents = contents.select("source", "snapshot_id", "f.*")
    path = f"{state}/downloads"
    stored = store.stored_files(spark, path).select("source", "sha256").distinct()
    done = log if force else _with_output(spark, root, state, log, stored)
    pending = manifest.pending_conversions(man, done, version, force).join(stored, ["source", "sha256"], "left_semi")
    aside = _log(spark, root, state, "set_aside")
    if not force:
        unreadable = aside.where((F.col("converter_version") == version) & (F.col("reason") == "error"))
        pending = pending.join(unreadable, keys, "left_anti")
    todo = materialize(contents.join(pending, keys, "left_semi").withColumn("file_id", F.monotonically_increasing_id()))
    if todo.isEmpty():
        return 0
    todo = materialize(todo.join(store.file_states(spark, path, todo), ["source", "sha256"]))
    failed = todo.where("not is_intact").select(*keys, F.lit("damaged").alias("reason"))
    intact = todo.where("is_intact").withColumn("cutoff", intake.cutoff_of("source", "url"))
    n, size = intact.agg(F.count(F.lit(1)), F.coalesce(F.sum("size_bytes"), F.lit(0))).first()
    if n:
        # Each task sorts its rows, so their number per task must not grow with the files.
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_TASK)
        files = store.stored_files(spark, path).join(small(intact.select("source", "sha256", "file_id")), ["source", "sha256"])
        rows = materialize(convert.snapshot_rows(files.where(store.intact()).drop("sha256"), small(intact), tasks), by=["_source"])
        convert.write_lake(rows, f"{state}/lake")
        errors = rows.where("status = 'error'").select("_source", "_snapshot_id", "_sha256", F.lit("error"))
        failed = materialize(failed.union(errors))
    if not (failed.isEmpty() and aside.isEmpty()):
        earlier = aside.join(todo, ["source", "snapshot_id"], "left_anti")
        write_log(spark, earlier.unionByName(failed.withColumn("converter_version", F.lit(version))), f"{state}/set_aside")
    if n:
        merged = manifest.conversion_log_upsert(log, convert.log_updates(rows, version)).drop("from_update")
        write_log(spark, merged, f"{state}/conversion_log")
    return n


def take_in(
    spark: SparkSession,
    landed: DataFrame,
    root: str,
    state: str,
    version: str = convert.CONVERTER_VERSION,
    force: bool = False,
    families: Sequence[str] | None = None,
    element_years: Sequence[int] | None = None,
) -> tuple[int, int, int]:
    """Log fetches, store new snapshots and convert what is pending; returns how many files, snapshots and conversions.

    With ``families`` or ``element_years``, other files are left alone.  Every
    step derives its work from what earlier versions below ``state`` already
    hold: a run stopped after any write is completed by the next one, and a
    rerun over the same files adds nothing.
    """
    took = store_files(spark, intake.choose_sources(landed, families, element_years), root, state)
    converted = convert_pending(spark, root, state, force, version, families, element_years)
    return took.count(), took.where("result = 'new'").count(), converted


def stored_conversions(spark: SparkSession, root: str, state: str) -> DataFrame:
    """What became of each stored snapshot: ``converted`` with its counts, ``damaged`` or ``error``, and its rows in the lake."""
    man, _, log = _state_tables(spark, root, state)
    keys = ["source", "snapshot_id", "sha256"]
    stored = store.stored_files(spark, f"{state}/downloads").select("source", "sha256").distinct()
    snapshots = manifest.with_snapshot_ids(man).select(keys).distinct().join(stored, ["source", "sha256"], "left_semi")
    lake = Lake(spark, f"{state}/lake")
    rows = lake.scan(*lake.sources()).groupBy(F.col("_source").alias("source"), F.col("_snapshot_id").alias("snapshot_id"), F.col("_sha256").alias("sha256"))
    rows = rows.agg(F.count(F.lit(1)).alias("lake_rows"))
    aside = _log(spark, root, state, "set_aside").select(*keys, "reason")
    counts = [F.when(F.col("reason").isNull(), F.col(c).cast("long")).alias(c) for c in ("rows_total", "rows_kept", "rows_dropped")]
    found = snapshots.join(log.select(*keys, "converter_version", "rows_total", "rows_kept", "rows_dropped"), keys, "left")
    found = found.join(aside, keys, "left").join(rows, keys, "left")
    return found.select(
        *keys,
        F.coalesce("reason", F.when(F.col("converter_version").isNotNull(), F.lit("converted"))).alias("status"),
        "converter_version",
        *counts,
        F.coalesce("lake_rows", F.lit(0)).alias("lake_rows"),
    )


def _landed_results(spark: SparkSession, landed: DataFrame, root: str, state: str) -> DataFrame:
    """Status and counts of each complete landed file, as logged for its snapshot."""
    found = stored_conversions(spark, root, state).where("status is not null")
    files = intake.measured(landed).where("is_complete").select("file_id", "source", "sha256")
    found = found.groupBy("source", "sha256").agg(*[F.any_value(c).alias(c) for c in ("status", "rows_total", "rows_kept", "rows_dropped")])
    results = materialize(files.join(found, ["source", "sha256"], "left").drop("sha256"))
    # Content that gave way to a later one under the same snapshot id has no log row.
    rest = results.where("status is null").select("file_id")
    known = results.where("status is not null")
    return known if rest.isEmpty() else known.unionByName(convert.lake_conversion(landed.join(rest, "file_id", "left_semi")))


def convert_landed(spark: SparkSession, root: str, state: str, force: bool = False) -> DataFrame:
    """Take in the landed files and write their snapshots to the lake; returns status and counts per complete file."""
    landed = read_table(spark, root, "landed_files")
    take_in(spark, landed, root, state, force=force)
    return _landed_results(spark, landed, root, state).select("file_id", "source", "status", "rows_total", "rows_kept", "rows_dropped")


def log_conversions(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Convert the landed files and write the log merged with their results as a new version; returns that log."""
    landed = read_table(spark, root, "landed_files")
    man, _, log = _state_tables(spark, root, state)
    take_in(spark, landed, root, state)
    updates = convert.conversion_updates(landed, man, _landed_results(spark, landed, root, state))
    merged = materialize(manifest.conversion_log_upsert(log, updates))
    write_log(spark, merged.drop("from_update"), f"{state}/conversion_log")
    return merged


def converted_tables(spark: SparkSession, state: str, complete_only: bool = True) -> dict[str, DataFrame]:
    """All rows converted below ``state``, by the lake table they belong to and under its column names.

    Snapshots whose files lack columns that staging needs are left out with ``complete_only``.
    """
    lake = Lake(spark, f"{state}/lake", complete_only)
    by_table: dict[str, list[str]] = {}
    for source in lake.sources():
        if table := lake_table_of(source):
            by_table.setdefault(table, []).append(source)
    return {t: with_lake_names(lake.scan(*sources), t) for t, sources in by_table.items()}


def refreshed(spark: SparkSession, root: str, state: str) -> Warehouse:
    """The warehouse over the lake tables of ``root`` and everything converted below ``state``."""
    return Warehouse(spark, root, added=converted_tables(spark, state))


def publish_refreshed(w: Warehouse, root: str, state: str, keep: str | None = None) -> tuple[str, int, str]:
    """Write all marts of ``w`` and make them visible if every contract holds; returns the step."""
    man, _, log = _state_tables(w.spark, root, state)
    report = warehouse_build(w, manifest.snapshot_catalog(man, log), f"{state}/published", keep)
    failed = [f"{r['table_name']} {r['check_name']}" for r in report.where("not passes and layer <> 'publish'").collect()]
    return "publish", len(PUBLISHED_TABLES), f"blocked by contracts: {', '.join(failed)}" if failed else "published"


def incremental_refresh(
    spark: SparkSession,
    root: str,
    state: str,
    families: Sequence[str] | None = None,
    element_years: Sequence[int] | None = None,
) -> DataFrame:
    """Intake landed files, store new snapshots, convert what is pending, rebuild and publish.

    ``state`` holds the stored files, versions of the manifest, check log and
    conversion log, the converted lake rows and the published marts.
    """
    landed = read_table(spark, root, "landed_files")
    n_files, n_new, converted = take_in(spark, landed, root, state, families=families, element_years=element_years)
    aside = _log(spark, root, state, "set_aside").groupBy("reason").count().collect()
    return _steps(
        spark,
        [
            ("intake", n_files, "landed files labelled"),
            ("stored", n_new, "new snapshots" if n_new else "nothing new"),
            ("converted", converted, "pending snapshots"),
            *[("set aside", int(r["count"]), r["reason"]) for r in aside],
            publish_refreshed(refreshed(spark, root, state), root, state),
        ],
    )


def release_files(spark: SparkSession, root: str) -> DataFrame:
    """Complete publisher files waiting for intake; their servers gave no modification time."""
    return read_table(spark, root, "release_files").withColumn("last_modified", F.lit(None).cast("string"))


def scheduled_run(
    spark: SparkSession,
    root: str,
    state: str,
    table: str,
    families: Sequence[str] | None = None,
    element_years: Sequence[int] | None = None,
) -> DataFrame:
    """Take in publisher files of the chosen families and return ``table`` over old and new rows.

    All marts are published together if every contract holds; the rows are returned either way.
    """
    take_in(spark, release_files(spark, root), root, state, families=families, element_years=element_years)
    w = refreshed(spark, root, state)
    publish_refreshed(w, root, state, keep=table)
    return getattr(w, table)


def release_file_refresh(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Take in complete publisher files and deliver the sector-region panel over old and new rows."""
    return scheduled_run(spark, root, state, "sector_region_quarter")


def annual_reports_monthly_run(spark: SparkSession, root: str, state: str, element_years: Sequence[int] | None = None) -> DataFrame:
    """Take in the report register and element files only, and deliver company figures per fiscal year."""
    return scheduled_run(spark, root, state, "annual_fundamentals", ("rik_reports_general", "rik_elements"), element_years)


def register_daily_run(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Take in the register file, update the kept history, and deliver every version that was added, changed or removed.

    The history below ``state`` starts from the lake tables of ``root``.  All marts
    are published with it if every contract holds; the rows are returned either way.
    """
    base = f"{state}/register_history"
    if not history_state.has_history(spark, base):
        w = Warehouse(spark, root)
        history_state.start_history(w.register_history, w.observation_dates, base)
    take_in(spark, release_files(spark, root), root, state, families=("rik_basic",))
    w = refreshed(spark, root, state)
    changes = history_state.update_history(w.staged_companies, materialize(w.observation_dates), base)
    w.register_history = history_state.read_history(spark, base)
    publish_refreshed(w, root, state)
    return changes


def stored_file_recovery(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Convert what an earlier run has stored but not converted; what became of each stored snapshot."""
    convert_pending(spark, root, state)
    return stored_conversions(spark, root, state).drop("converter_version")


def forced_reconversion(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Convert every stored file again; per converted snapshot, what was counted and what the lake now holds."""
    convert_pending(spark, root, state, force=True)
    return stored_conversions(spark, root, state).where("status = 'converted'").drop("status")


def lake_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the new publisher files per source, and how full they are."""
    rows = convert.new_snapshot_rows(release_files(spark, root), read_table(spark, root, "snapshot_manifest"))
    return convert.column_report(materialize(rows))


def mart_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Per mart: rows added, removed, changed and unchanged between two states of the lake."""

    def change(name: str, keys: list[str]) -> DataFrame:
        def side(w: Warehouse, label: str) -> DataFrame:
            df = getattr(w, name)
            return df.select(*keys, F.struct(*[c for c in df.columns if c not in keys]).alias("row"), F.lit(label).alias("side"))

        def row_of(label: str) -> F.Column:
            return F.any_value(F.when(F.col("side") == label, F.col("row")), F.lit(True))

        per_key = side(before, "before").unionByName(side(after, "after")).groupBy(*keys)
        old, new = F.col("old"), F.col("new")
        both = old.isNotNull() & new.isNotNull()
        return per_key.agg(row_of("before").alias("old"), row_of("after").alias("new")).agg(
            F.lit(name).alias("mart_name"),
            F.count("old").alias("n_before"),
            F.count("new").alias("n_after"),
            F.count_if(old.isNull()).alias("n_added"),
            F.count_if(new.isNull()).alias("n_removed"),
            F.count_if(both & ~old.eqNullSafe(new)).alias("n_changed"),
            F.count_if(both & old.eqNullSafe(new)).alias("n_unchanged"),
        )

    return reduce(DataFrame.unionByName, [change(name, keys) for name, keys in IMPACT_KEYS.items()])


def refresh_impact(spark: SparkSession, root: str, state: str) -> DataFrame:
    """What the new publisher files change in each mart."""
    take_in(spark, release_files(spark, root), root, state)
    return mart_changes(Warehouse(spark, root).write_shared(), refreshed(spark, root, state).write_shared())


def full_rebuild(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Verify every stored snapshot; stop on any problem, else reconvert all, rebuild and publish."""
    store_files(spark, read_table(spark, root, "landed_files"), root, state)
    man = _log(spark, root, state, "manifest")
    files = store.file_states(spark, f"{state}/downloads", materialize(man.select("source", "sha256").distinct()))
    by_kind = intake.verify_files(man, files).groupBy("problem").count().collect()
    if by_kind:
        rows = [("verify", int(r["count"]), r["problem"]) for r in by_kind]
        rows.append(("rebuild", 0, "stopped: verification found problems"))
        return _steps(spark, rows)
    converted = convert_pending(spark, root, state, force=True)
    published = publish_refreshed(refreshed(spark, root, state), root, state)
    return _steps(spark, [("verify", 0, "no problems"), ("reconvert", converted, "snapshots"), published])
