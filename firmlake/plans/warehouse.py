"""The company warehouse: every derived table as a lazily built DataFrame.

``Warehouse(spark, root)`` reads the raw lake tables from ``root`` (one Parquet
table per name) and exposes each staged, intermediate and mart table as a
property.  Properties are cached on the instance, so one job builds each plan
once and Spark reuses shared shuffles inside one action.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.plans import marts, register, reports, staging, tax
from firmlake.operators.sequence import DEFAULT_HOT_THRESHOLD
from firmlake.session import materialize, small
from firmlake.sources.lake import read_table


# Tables that several others derive from, each after those it needs.
SHARED = (
    "staged_tax_years",
    "company_attributes",
    "quarters_latest",
    "annual_reports_latest",
    "element_values",
    "register_history",
    "company_quarter_facts",
    "annual_fundamentals",
)


class Warehouse:
    """Derived tables of one lake root."""

    def __init__(self, spark: SparkSession, root: str, hot_threshold: int = DEFAULT_HOT_THRESHOLD, added: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        # Rows above which one key is split across tasks in order-dependent steps.
        self.hot_threshold = hot_threshold
        # Newly converted rows by lake table; they replace stored rows of the same snapshot.
        self.added = added or {}

    def raw(self, name: str) -> DataFrame:
        stored = read_table(self.spark, self.root, name)
        if name not in self.added:
            return stored
        new = self.added[name]
        snapshot = ["_source", "_snapshot_id"]
        if set(snapshot) <= set(stored.columns):
            stored = stored.join(small(new.select(snapshot).distinct()), snapshot, "left_anti")
        return stored.unionByName(new.select(*[c for c in stored.columns if c in new.columns]), allowMissingColumns=True)

    def write_shared(self, names: Sequence[str] = SHARED) -> Warehouse:
        """Write tables that others derive from once, each from the files of earlier ones.

        For jobs over many tables: a plan that reads a table twice computes it
        twice.  Tables derived before this call keep their old plans.
        """
        for name in names:
            setattr(self, name, materialize(getattr(self, name)))
        return self

    def of_company(self, code: Column) -> Warehouse:
        """The same tables for one company, filtered before anything is shuffled.

        The register calendar still covers all companies.  Columns that compare a
        company with others, such as ``is_in_latest_release``, need the whole warehouse.
        """
        one = Warehouse(self.spark, self.root, self.hot_threshold, self.added)
        own = F.col("registry_code") == code
        one.observation_dates = self.observation_dates
        one.staged_tax_years = self.staged_tax_years.where(own)
        one.staged_companies = self.staged_companies.where(own)
        one.staged_reports = self.staged_reports.where(own)
        filed = one.staged_reports.select(F.col("element_report_id").alias("report_id"))
        one.staged_elements = self.staged_elements.join(filed, "report_id", "left_semi")
        return one

    # -- staging ---------------------------------------------------------
    @cached_property
    def sections(self) -> DataFrame:
        return self.raw("activity_sections")

    @cached_property
    def staged_tax_years(self) -> DataFrame:
        return staging.stage_taxpayer_years(self.raw("tax_release_rows"))

    @cached_property
    def staged_companies(self) -> DataFrame:
        return staging.stage_companies(self.raw("register_rows"))

    @cached_property
    def staged_reports(self) -> DataFrame:
        return staging.stage_annual_reports(self.raw("report_rows"))

    @cached_property
    def staged_elements(self) -> DataFrame:
        return staging.stage_report_elements(self.raw("element_rows"))

    # -- tax -------------------------------------------------------------
    @cached_property
    def quarters_all_releases(self) -> DataFrame:
        return tax.quarters_all_releases(self.staged_tax_years)

    @cached_property
    def quarters_latest(self) -> DataFrame:
        return tax.latest_of_staged(self.staged_tax_years)

    @cached_property
    def company_quarters(self) -> DataFrame:
        return tax.company_quarters(self.quarters_latest)

    @cached_property
    def company_attributes(self) -> DataFrame:
        return tax.company_attributes(self.staged_tax_years, self.sections)

    @cached_property
    def company_attributes_companies(self) -> DataFrame:
        return self.company_attributes.where(F.col("taxpayer_type") == tax.COMPANY)

    @cached_property
    def tax_revisions(self) -> DataFrame:
        return tax.tax_revisions(self.quarters_all_releases, self.hot_threshold)

    @cached_property
    def revisions_summary(self) -> DataFrame:
        return tax.revisions_summary(self.tax_revisions)

    @cached_property
    def complete_year_totals(self) -> DataFrame:
        return tax.complete_year_totals(self.company_quarters)

    # -- register --------------------------------------------------------
    @cached_property
    def snapshot_calendar(self) -> DataFrame:
        """All register snapshots, those without a single company included."""
        return register.observation_calendar(staging.snapshots(self.raw("register_rows")))

    @cached_property
    def observation_dates(self) -> DataFrame:
        """The calendar of snapshots that hold companies; one that lost them all does not end every company."""
        return register.observation_calendar(self.staged_companies)

    @cached_property
    def sightings(self) -> DataFrame:
        return register.sightings(self.staged_companies, self.observation_dates)

    @cached_property
    def register_history(self) -> DataFrame:
        return register.register_history(self.sightings)

    # -- annual reports --------------------------------------------------
    @cached_property
    def annual_reports_latest(self) -> DataFrame:
        return reports.annual_reports_latest(self.staged_reports)

    @cached_property
    def element_values(self) -> DataFrame:
        return reports.element_values(self.staged_elements)

    @cached_property
    def report_link_coverage(self) -> DataFrame:
        return reports.report_link_coverage(self.annual_reports_latest, self.staged_elements)

    @cached_property
    def annual_fundamentals(self) -> DataFrame:
        return reports.annual_fundamentals(self.annual_reports_latest, self.element_values, self.company_attributes)

    @cached_property
    def sector_fundamentals_year(self) -> DataFrame:
        return reports.sector_fundamentals_year(self.annual_fundamentals)

    @cached_property
    def tax_vs_annual_report(self) -> DataFrame:
        return reports.tax_vs_annual_report(self.complete_year_totals, self.annual_fundamentals)

    # -- marts -----------------------------------------------------------
    @cached_property
    def company_quarter_facts(self) -> DataFrame:
        return marts.company_quarter_facts(self.company_quarters, self.company_attributes_companies, self.register_history)

    @cached_property
    def sector_region_quarter(self) -> DataFrame:
        return marts.sector_region_quarter(self.company_quarter_facts, self.sections)

    @cached_property
    def sector_region_quarter_revisions(self) -> DataFrame:
        return marts.sector_region_quarter_revisions(
            self.staged_tax_years, self.quarters_all_releases, self.company_attributes_companies
        )

    @cached_property
    def company_dimension(self) -> DataFrame:
        return marts.company_dimension(self.register_history, self.company_attributes_companies)

    @cached_property
    def join_coverage(self) -> DataFrame:
        status = reports.report_status_by_year(self.annual_reports_latest)
        return marts.join_coverage(self.company_quarters, self.staged_companies, self.register_history, status)

    @cached_property
    def register_match_rate(self) -> DataFrame:
        return marts.register_match_rate(self.join_coverage)
