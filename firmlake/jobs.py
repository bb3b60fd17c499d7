"""Jobs: one function ``(spark, root) -> DataFrame`` per published table or report.

``root`` is a folder holding the raw lake tables as ``{name}.parquet``.  Each
job builds its plan lazily; nothing is collected to the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.plans import build, insights, marts, quality, serving, tax
from firmlake.plans import reports as rep
from firmlake.plans.marts import quarter_register_asof as _q_reg_asof
from firmlake.plans.marts import quarter_sector_asof as _q_sec_asof
from firmlake.plans.register import change_events
from firmlake.plans.warehouse import Warehouse
from firmlake.session import configure, work_dir
from firmlake.sources import changes, convert, intake, manifest, pages
from firmlake.sources.lake import read_table as _read_table
from firmlake.streaming import jobs as streaming

def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a raw table with the session settings the jobs rely on applied."""
    return _read_table(configure(spark), root, name)


# Default search term of the company search page.
SEARCH_TERM = "kivi"


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(configure(spark), root)


# -- staging -----------------------------------------------------------------
def stage_taxpayer_years(spark: SparkSession, root: str) -> DataFrame:
    """Typed tax-release rows after the privacy rule."""
    return _w(spark, root).staged_tax_years


def stage_companies(spark: SparkSession, root: str) -> DataFrame:
    """Typed register rows after the privacy rule."""
    return _w(spark, root).staged_companies


def stage_annual_reports(spark: SparkSession, root: str) -> DataFrame:
    """Typed annual-report register rows."""
    return _w(spark, root).staged_reports


def stage_report_elements(spark: SparkSession, root: str) -> DataFrame:
    """Typed report-element rows with exact decimal values."""
    return _w(spark, root).staged_elements


# -- tax ---------------------------------------------------------------------
def quarters_all_releases(spark: SparkSession, root: str) -> DataFrame:
    """Company-quarter rows of every release, published or not."""
    return _w(spark, root).quarters_all_releases


def quarters_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest published value per company-quarter."""
    return _w(spark, root).quarters_latest


def tax_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Changes of published values between consecutive appearances."""
    return _w(spark, root).tax_revisions


def revisions_summary(spark: SparkSession, root: str) -> DataFrame:
    """Company revisions per release pair, period, metric and kind."""
    return _w(spark, root).revisions_summary


def company_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Name, sector and region of each taxpayer per release."""
    return _w(spark, root).company_attributes


def unpublished_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Quarter rows a release could not yet contain, per release file."""
    return tax.unpublished_quarters(_w(spark, root).quarters_all_releases)


def dropped_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies absent from the newest release of their last reporting year."""
    return tax.dropped_companies(_w(spark, root).company_quarters)


def complete_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Yearly tax totals when all four quarters are known."""
    return _w(spark, root).complete_year_totals


def metric_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Company quarters in long form, one row per metric."""
    return tax.metric_unpivot(_w(spark, root).company_quarters)


def tax_grain_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staged tax keys repeated within one release file."""
    return tax.tax_grain_violations(_w(spark, root).staged_tax_years)


def period_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Company quarters with the values of one year and one quarter earlier."""
    q = _w(spark, root).company_quarters.select(
        "registry_code", "tax_year", "quarter", "employees", "turnover", "labour_taxes"
    )
    return tax.period_pairs(q)


# -- register ----------------------------------------------------------------
def snapshot_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Register observation dates in order, with the snapshot used for each."""
    return _w(spark, root).snapshot_calendar


def register_change_events(spark: SparkSession, root: str) -> DataFrame:
    """Per sighting: first sighting, return after a gap, tracked change."""
    return change_events(_w(spark, root).sightings)


def register_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 register history with absence versions."""
    return _w(spark, root).register_history


def register_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Companies starting a register version per date and reason."""
    from firmlake.plans.register import change_summary

    return change_summary(change_events(_w(spark, root).sightings))


# -- annual reports ----------------------------------------------------------
def annual_reports_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest annual report per company and fiscal year."""
    return _w(spark, root).annual_reports_latest


def latest_report_status(spark: SparkSession, root: str) -> DataFrame:
    """Newest known company status from the report files."""
    return rep.latest_report_status(_w(spark, root).staged_reports)


def newest_element_release(spark: SparkSession, root: str) -> DataFrame:
    """Release used for each report's element values."""
    return rep.newest_element_release(_w(spark, root).staged_elements)


def element_values(spark: SparkSession, root: str) -> DataFrame:
    """Resolved element values from each report's newest release."""
    return _w(spark, root).element_values


def report_link_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How element rows connect to reports."""
    return _w(spark, root).report_link_coverage


def element_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Headline elements as columns, one row per report."""
    return rep.element_pivot(_w(spark, root).element_values)


def element_conflict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Conflicting report figures per element code and fiscal year."""
    return rep.element_conflict_summary(_w(spark, root).element_values)


def annual_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """Company by fiscal year fundamentals with the sector at period end."""
    return _w(spark, root).annual_fundamentals


def sector_fundamentals_year(spark: SparkSession, root: str) -> DataFrame:
    """Sector by fiscal year totals, medians and ratios."""
    return _w(spark, root).sector_fundamentals_year


def tax_vs_annual_report(spark: SparkSession, root: str) -> DataFrame:
    """Tax totals reconciled with annual-report figures."""
    return _w(spark, root).tax_vs_annual_report


def reconciliation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal year agreement of tax totals and annual reports."""
    return rep.reconciliation_summary(_w(spark, root).tax_vs_annual_report)


def ratio_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of turnover-to-revenue ratios for the second-newest year."""
    return rep.ratio_histogram(_w(spark, root).tax_vs_annual_report)


def sector_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sectors ranked by revenue per full-time employee."""
    w = _w(spark, root)
    return rep.sector_ranking(w.sector_fundamentals_year, w.sections)


# -- marts -------------------------------------------------------------------
def quarter_sector_asof(spark: SparkSession, root: str) -> DataFrame:
    """Company quarters matched forward to the first release after quarter end."""
    w = _w(spark, root)
    return _q_sec_asof(w.company_quarters, w.company_attributes_companies)


def quarter_register_asof(spark: SparkSession, root: str) -> DataFrame:
    """Company quarters matched backward to the register version in force."""
    w = _w(spark, root)
    return _q_reg_asof(w.company_quarters, w.register_history)


def company_quarter_facts(spark: SparkSession, root: str) -> DataFrame:
    """Company by quarter facts with point-in-time attributes."""
    return _w(spark, root).company_quarter_facts


def sector_region_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Additive sector x region x quarter panel with matched growth sums."""
    return _w(spark, root).sector_region_quarter


def sector_region_quarter_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The panel as it stood at each tax release, to see how far revisions move matched growth."""
    return _w(spark, root).sector_region_quarter_revisions


def company_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Current row per company from the register and tax data."""
    return _w(spark, root).company_dimension


def key_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct company codes of the register and tax data."""
    from firmlake.plans.marts import key_universe as ku

    w = _w(spark, root)
    return ku(w.register_history, w.company_attributes_companies)


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Register match and reason per tax company."""
    return _w(spark, root).join_coverage


def register_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Register match rate of companies reporting in the newest quarter."""
    return _w(spark, root).register_match_rate


# -- serving -----------------------------------------------------------------
def headline_metrics(spark: SparkSession, root: str, regions: Sequence[str] | None = None) -> DataFrame:
    """Headline figures per quarter and metric."""
    return serving.headline_metrics(_w(spark, root).sector_region_quarter, regions)


def available_quarters(spark: SparkSession, root: str) -> DataFrame:
    """Quarters of the panel with labels, newest first."""
    return serving.available_quarters(_w(spark, root).sector_region_quarter)


def growth_by_region(spark: SparkSession, root: str, regions: Sequence[str] | None = None) -> DataFrame:
    """Matched growth per region group."""
    return serving.growth_by_region(_w(spark, root).sector_region_quarter, regions)


def growth_by_sector(spark: SparkSession, root: str, regions: Sequence[str] | None = None) -> DataFrame:
    """Sectors ranked by matched growth."""
    return serving.growth_by_sector(_w(spark, root).sector_region_quarter, regions)


def turnover_per_employee(spark: SparkSession, root: str, regions: Sequence[str] | None = None) -> DataFrame:
    """Turnover per employee of employers by region."""
    return serving.turnover_per_employee(_w(spark, root).sector_region_quarter, regions)


def region_quarter_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Panel rolled up to region group and quarter."""
    return serving.region_quarter_rollup(_w(spark, root).sector_region_quarter)


def company_search(spark: SparkSession, root: str, term: str = SEARCH_TERM) -> DataFrame:
    """Company search by code or name fragment."""
    return serving.company_search(_w(spark, root).company_dimension, term)


def company_profile(spark: SparkSession, root: str, code: str | None = None) -> DataFrame:
    """Timeline of the company with registry code ``code``, by default the least code in the tax data."""
    w = _w(spark, root)
    if code is None:
        chosen = w.company_attributes_companies.agg(F.min("registry_code")).scalar()
    else:
        chosen = F.lit(code)
    one = w.of_company(chosen)
    return serving.company_profile(one.company_quarter_facts, one.register_history, one.annual_fundamentals)


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Companies per register match reason."""
    return serving.coverage_summary(_w(spark, root).join_coverage)


# -- data quality --------------------------------------------------------------
def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of never-NULL staged columns."""
    return quality.not_null_violations(_w(spark, root))


def accepted_values_violations(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the accepted lists."""
    return quality.accepted_values_violations(_w(spark, root))


def relationship_violations(spark: SparkSession, root: str) -> DataFrame:
    """Element report ids without a staged report."""
    return quality.relationship_violations(_w(spark, root))


def expression_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose registry code is not eight digits."""
    return quality.expression_violations(_w(spark, root))


def scd2_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """SCD2 invariant violations of the register history."""
    return quality.scd2_integrity_check(_w(spark, root))


def row_conservation_check(spark: SparkSession, root: str) -> DataFrame:
    """Row counts kept by the unpivot and the enrichment."""
    return quality.row_conservation_check(_w(spark, root))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return manifest.snapshot_catalog(read_table(spark, root, "snapshot_manifest"), read_table(spark, root, "conversion_log"))


def data_quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Fourteen quality rules with affected and out-of counts."""
    return quality.data_quality_ledger(_w(spark, root), _catalog(spark, root))


def ledger_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of affected rows per quality rule."""
    return serving.ledger_shares(data_quality_ledger(spark, root))


def contract_report(spark: SparkSession, root: str) -> DataFrame:
    """Violation count of every data contract."""
    return quality.contract_report(_w(spark, root).write_shared())


def mart_contract_checks(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the contracts on intermediate tables and marts."""
    return quality.mart_contract_checks(_w(spark, root).write_shared())


def job_flows(spark: SparkSession, root: str) -> DataFrame:
    """Jobs created and lost per sector and quarter."""
    return marts.job_flows(_w(spark, root).company_quarter_facts)


def missing_annual_reports(spark: SparkSession, root: str) -> DataFrame:
    """Companies with tax activity in a year for which they filed no annual report."""
    w = _w(spark, root)
    return marts.missing_annual_reports(w.company_quarter_facts, w.staged_reports)


# -- ingestion -----------------------------------------------------------------
# Reference time of freshness reports when no other is given (UTC).
FRESHNESS_NOW = "2026-10-12T12:00:00"
CONVERTER_VERSION = "2"


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshots with their conversion record."""
    return _catalog(spark, root)


def snapshot_listing(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with short hashes and newest times per source."""
    return manifest.snapshot_listing(read_table(spark, root, "snapshot_manifest"))


def pending_conversions(spark: SparkSession, root: str, version: str = CONVERTER_VERSION, force: bool = False) -> DataFrame:
    """Manifest snapshots still to convert under the current converter."""
    return manifest.pending_conversions(
        read_table(spark, root, "snapshot_manifest"), read_table(spark, root, "conversion_log"), version, force
    )


def conversion_log_upsert(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Conversion log merged with results from the landed files, also written as a new version below ``state``."""
    return build.log_conversions(configure(spark), root, state or _own_state(spark, "conversion-log"))


def source_freshness(spark: SparkSession, root: str, now: str = FRESHNESS_NOW) -> DataFrame:
    """Check and content age per source against family limits."""
    return manifest.source_freshness(read_table(spark, root, "snapshot_manifest"), read_table(spark, root, "fetch_checks"), now)


def lake_freshness(spark: SparkSession, root: str, now: str = FRESHNESS_NOW) -> DataFrame:
    """Age of the newest retrieval per lake source."""
    tables = [read_table(spark, root, t) for t in ("tax_release_rows", "register_rows", "report_rows", "element_rows")]
    return manifest.lake_freshness(tables, now)


def privacy_filter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept and dropped by the privacy rule per lake snapshot."""
    from firmlake.plans.staging import register_privacy_keep, tax_privacy_keep

    def counts(df: DataFrame, keep) -> DataFrame:
        return df.groupBy("_source", "_snapshot_id").agg(
            F.count(F.lit(1)).alias("rows_total"), F.count_if(keep).alias("rows_kept")
        )

    u = counts(read_table(spark, root, "tax_release_rows"), tax_privacy_keep()).unionByName(
        counts(read_table(spark, root, "register_rows"), register_privacy_keep())
    )
    return u.select("_source", "_snapshot_id", "rows_total", "rows_kept", (F.col("rows_total") - F.col("rows_kept")).alias("rows_dropped"))


def source_routing(spark: SparkSession, root: str) -> DataFrame:
    """Family, delimiter, privacy rule and limits per landed file."""
    return intake.source_routing(read_table(spark, root, "landed_files"))


def snapshot_intake(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Transfer check, hash and new-or-unchanged label per landed file; logs fetches and stores new content below ``state``."""
    spark = configure(spark)
    return build.store_files(spark, read_table(spark, root, "landed_files"), root, state or _own_state(spark, "intake"))


def snapshot_verification(spark: SparkSession, root: str) -> DataFrame:
    """Manifest entries whose stored bytes are duplicated, missing or wrong."""
    return intake.snapshot_verification(read_table(spark, root, "snapshot_manifest"), read_table(spark, root, "landed_files"))


def zip_member_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed ZIP archives that do not hold exactly one file."""
    return intake.zip_member_check(read_table(spark, root, "landed_files"))


def lake_conversion(spark: SparkSession, root: str, state: str | None = None, force: bool = False) -> DataFrame:
    """Per complete landed file: conversion status and row counts; writes the rows of new snapshots below ``state``.

    With ``force``, snapshots that are there already are converted again and replaced.
    """
    return build.convert_landed(configure(spark), root, state or _own_state(spark, "conversion"), force)


def link_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Newest download link per page and year."""
    return pages.link_discovery(read_table(spark, root, "publisher_pages"))


# -- build, refresh and rebuild ------------------------------------------------
def publish_marts(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Publish the marts and the section lookup as one version when every contract passes."""
    return build.publish_marts(_w(spark, root), _catalog(spark, root), base or work_dir(spark, "published"))


def warehouse_build(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Stage, derive, check every contract and publish; returns the contract report with the outcome."""
    return build.warehouse_build(_w(spark, root), _catalog(spark, root), base or work_dir(spark, "published"))


def incremental_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Intake new downloads, convert new snapshots, rebuild and publish; a rerun adds nothing."""
    return build.incremental_refresh(configure(spark), root, state or work_dir(spark, "refresh"))


def full_rebuild(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Verify every snapshot; only without problems reconvert everything, rebuild and publish."""
    return build.full_rebuild(configure(spark), root, state or work_dir(spark, "rebuild"))


def _own_state(spark: SparkSession, name: str) -> str:
    """A state folder for one call: without a folder of the caller's, nothing is carried over."""
    return work_dir(configure(spark), f"{name}/{uuid.uuid4().hex}")


def release_file_refresh(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Sector-region panel after taking in complete publisher files; pass ``state`` to carry on from earlier runs."""
    return build.release_file_refresh(configure(spark), root, state or _own_state(spark, "releases"))


def annual_reports_monthly_run(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Company figures per fiscal year after taking in the report register and element files only."""
    return build.annual_reports_monthly_run(configure(spark), root, state or _own_state(spark, "monthly"))


def register_daily_run(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Register history versions that the newest register file adds, changes or removes."""
    return build.register_daily_run(configure(spark), root, state or _own_state(spark, "daily"))


def refresh_impact(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Rows that new publisher files add, remove and change in each mart."""
    return build.refresh_impact(configure(spark), root, state or _own_state(spark, "impact"))


def lake_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns that each source's new files carry, since when and how full."""
    return build.lake_column_report(configure(spark), root)


def snapshot_change_store(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Store register and report snapshots as changes below ``base``, restore each and compare it with the original.

    One row per snapshot with its kept, added, removed and restored rows; fails if any row differs.
    """
    base = base or _own_state(spark, "changes")
    checked = []
    for name in ("register_rows", "report_rows"):
        rows = read_table(spark, root, name)
        changes.add_snapshots(rows, f"{base}/{name}")
        checked.append(changes.check_store(rows, f"{base}/{name}"))
    return checked[0].union(checked[1])


# -- company reports across tables ------------------------------------------------
def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Annual-report figures that changed between releases, with company and fiscal year."""
    w = _w(spark, root)
    return insights.report_restatements(w.staged_elements, w.staged_reports)


def company_relocations(spark: SparkSession, root: str) -> DataFrame:
    """Companies and jobs that moved from one county to another, by date."""
    w = _w(spark, root)
    return insights.company_relocations(w.sightings, w.quarters_latest)


def company_peer_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where each company stands in its sector and fiscal year in productivity, profitability and solvency."""
    return insights.company_peer_positions(_w(spark, root).annual_fundamentals)


def private_person_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Codes of private persons in rows that the privacy rules keep, per source."""
    return insights.private_person_leaks(*[read_table(spark, root, t) for t in ("tax_release_rows", "register_rows", "report_rows")])


# -- streaming -----------------------------------------------------------------
def tax_release_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest-appearance values maintained over a stream of tax rows."""
    return streaming.tax_release_stream_latest(configure(spark), root)


def tax_revision_stream(spark: SparkSession, root: str) -> DataFrame:
    """Revisions emitted once each over a stream of tax rows."""
    return streaming.tax_revision_stream(configure(spark), root)


def register_stream_history(spark: SparkSession, root: str) -> DataFrame:
    """Register history kept current over a stream of snapshot rows."""
    return streaming.register_stream_history(configure(spark), root)


def landed_file_stream_intake(spark: SparkSession, root: str) -> DataFrame:
    """Landed files labelled once each as they stream in."""
    return streaming.landed_file_stream_intake(configure(spark), root)


def element_stream_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Resolved report elements maintained over a stream of element rows."""
    return streaming.element_stream_resolution(configure(spark), root)


def sector_panel_stream(spark: SparkSession, root: str) -> DataFrame:
    """Sector panel kept current over streams of tax and register rows."""
    return streaming.sector_panel_stream(configure(spark), root)
