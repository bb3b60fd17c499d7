"""Serving queries over the marts: headline figures, growth series, rankings, search and profiles.

The marts are additive, so every query here sums them again and computes
ratios after the roll-up.  Inputs are already aggregated (a few rows per
sector, region and quarter), so the small global windows used for ranking run
on tiny tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.columns import ratio, year_quarter_label

GROWTH_METRICS = ("employees", "turnover", "labour_taxes")
UNKNOWN_REGION = "Unknown"


def _in_regions(panel: DataFrame, regions: Sequence[str] | None) -> DataFrame:
    """Rows of the chosen region groups; of all known ones by default."""
    region = F.col("region_group")
    return panel.where(region != UNKNOWN_REGION if regions is None else region.isin(*regions))


def _metric_rows(panel: DataFrame, keys: list[str]) -> DataFrame:
    """Long form: one row per panel row and growth metric with its total and matched sums."""
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(m).cast("bigint").alias("total"),
                F.col(f"{m}_matched_current_yoy").alias("cur"),
                F.col(f"{m}_matched_previous_yoy").alias("prev"),
            )
            for m in GROWTH_METRICS
        ]
    )
    return panel.select(*keys, F.inline(rows))


def headline_metrics(panel: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Per quarter and metric: total, matched growth, companies reporting, turnover per employee."""
    p = _in_regions(panel, regions)
    per_q = p.groupBy("year_quarter").agg(
        F.sum("n_companies_reporting").cast("bigint").alias("n_companies_reporting"),
        ratio(F.sum("turnover_of_employers"), F.sum("employees_of_employers")).alias("turnover_per_employee"),
    )
    per_m = _metric_rows(p, ["year_quarter"]).groupBy("year_quarter", "metric").agg(
        F.sum("total").cast("bigint").alias("total"),
        (ratio(F.sum("cur"), F.sum("prev")) - 1).alias("growth_yoy"),
    )
    return per_m.join(per_q, "year_quarter").select(
        "year_quarter", "metric", "total", "growth_yoy", "n_companies_reporting", "turnover_per_employee"
    )


def available_quarters(panel: DataFrame) -> DataFrame:
    """Distinct quarters of the panel with labels, numbered from the newest."""
    q = panel.select("year_quarter", "tax_year", "quarter").distinct()
    w = Window.orderBy(F.col("year_quarter").desc())
    return q.select(
        "year_quarter",
        year_quarter_label("tax_year", "quarter").alias("label"),
        F.row_number().over(w).cast("int").alias("seq"),
    )


def growth_by_region(panel: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Matched year-on-year growth per region group, quarter and metric, where prev > 0."""
    p = _in_regions(panel, regions)
    g = _metric_rows(p, ["year_quarter", "tax_year", "quarter", "region_group"]).groupBy(
        "year_quarter", "tax_year", "quarter", "region_group", "metric"
    ).agg(F.sum("cur").cast("bigint").alias("cur"), F.sum("prev").cast("bigint").alias("prev"))
    return g.where(F.col("prev") > 0).select(
        "year_quarter",
        year_quarter_label("tax_year", "quarter").alias("label"),
        "region_group",
        "metric",
        "cur",
        "prev",
        (ratio("cur", "prev") - 1).alias("growth"),
    )


def growth_by_sector(panel: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Known sectors ranked by matched growth per quarter and metric."""
    p = _in_regions(panel, regions).where(F.col("section_code") != "?")
    g = _metric_rows(p, ["year_quarter", "section_code", "section_name"]).groupBy(
        "year_quarter", "metric", "section_code"
    ).agg(
        F.first("section_name").alias("section_name"),
        F.sum("cur").cast("bigint").alias("cur"),
        F.sum("prev").cast("bigint").alias("prev"),
    )
    g = g.where(F.col("prev") > 0).withColumn("growth", ratio("cur", "prev") - 1)
    # At most 21 sectors per (quarter, metric).
    w = Window.partitionBy("year_quarter", "metric").orderBy(F.col("growth").desc(), F.col("section_code").asc())
    return g.select(
        "year_quarter", "metric", "section_code", "section_name", "cur", "prev", "growth",
        F.row_number().over(w).cast("int").alias("rank"),
    )


def turnover_per_employee(panel: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Turnover per employee of employers by region group and quarter, ranked within the quarter."""
    p = _in_regions(panel, regions)
    g = p.groupBy("year_quarter", "region_group").agg(
        F.sum("turnover_of_employers").cast("bigint").alias("turnover_of_employers"),
        F.sum("employees_of_employers").cast("bigint").alias("employees_of_employers"),
    ).where(F.col("employees_of_employers") > 0)
    g = g.withColumn("turnover_per_employee", ratio("turnover_of_employers", "employees_of_employers"))
    w = Window.partitionBy("year_quarter").orderBy(F.col("turnover_per_employee").desc(), F.col("region_group").asc())
    return g.select(
        "year_quarter", "region_group", "turnover_of_employers", "employees_of_employers", "turnover_per_employee",
        F.row_number().over(w).cast("int").alias("rank"),
    )


ROLLUP_SUMS = (
    "n_companies_reporting",
    "employees",
    "turnover",
    "employees_matched_current_yoy",
    "employees_matched_previous_yoy",
    "turnover_matched_current_yoy",
    "turnover_matched_previous_yoy",
)


def region_quarter_rollup(panel: DataFrame) -> DataFrame:
    """Panel summed to region group and quarter, growth recomputed from the sums."""
    g = panel.groupBy("year_quarter", "region_group").agg(*[F.sum(c).cast("bigint").alias(c) for c in ROLLUP_SUMS])
    return g.select(
        "year_quarter",
        "region_group",
        *ROLLUP_SUMS,
        (ratio("employees_matched_current_yoy", "employees_matched_previous_yoy") - 1).alias("employees_growth_yoy"),
        (ratio("turnover_matched_current_yoy", "turnover_matched_previous_yoy") - 1).alias("turnover_growth_yoy"),
    )


def _literal_contains(col: str, term: str) -> F.Column:
    """Case-insensitive substring test where ``%`` and ``_`` in ``term`` are literal."""
    return F.instr(F.lower(F.col(col)), F.lit(term.lower())) > 0


def company_search(dimension: DataFrame, term: str, limit: int = 50) -> DataFrame:
    """Companies whose code equals ``term`` or whose name contains it; registered first.

    The limit is the feature (a search page); ``orderBy().limit()`` plans a
    top-k that keeps only ``limit`` rows per task.
    """
    hits = dimension.where((F.col("registry_code") == F.lit(term)) | _literal_contains("company_name", term))
    ordered = hits.orderBy(
        F.col("is_in_register_now").desc(), F.col("company_name").asc_nulls_last(), F.col("registry_code").asc()
    ).limit(limit)
    w = Window.orderBy(
        F.col("is_in_register_now").desc(), F.col("company_name").asc_nulls_last(), F.col("registry_code").asc()
    )
    return ordered.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "registry_code",
        "company_name",
        "is_in_register_now",
        "section_code",
        "region_group",
    )


def company_profile(facts: DataFrame, history: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """One company's quarters, register versions and annual reports, each numbered in order.

    The inputs hold that company only.
    """
    q = facts.select(
        F.lit("quarter").alias("kind"),
        "registry_code",
        F.col("year_quarter").cast("string").alias("period"),
        F.col("turnover").cast("bigint").alias("value"),
        F.lit(None).cast("string").alias("status"),
    )
    v = history.select(
        F.lit("register_version").alias("kind"),
        "registry_code",
        F.date_format("valid_from", "yyyy-MM-dd").alias("period"),
        F.lit(None).cast("bigint").alias("value"),
        F.col("status_code").alias("status"),
    )
    a = fundamentals.select(
        F.lit("annual_report").alias("kind"),
        "registry_code",
        F.col("fiscal_year").cast("string").alias("period"),
        F.col("revenue").cast("bigint").alias("value"),
        F.lit(None).cast("string").alias("status"),
    )
    rows = q.unionByName(v).unionByName(a)
    # One company's rows: a handful per kind.
    w = Window.partitionBy("kind").orderBy("period")
    return rows.select("kind", F.row_number().over(w).cast("int").alias("seq"), "registry_code", "period", "value", "status")


def coverage_summary(coverage: DataFrame) -> DataFrame:
    """Companies per match reason and how many reported in the newest quarter.

    Counted per (reason, quarter) first; that table has a few rows per reason,
    so the newest quarter is taken over it with a small window.
    """
    per_q = coverage.groupBy("match_reason", "last_reporting_year_quarter").agg(F.count(F.lit(1)).alias("__n"))
    per_q = per_q.withColumn("__newest", F.max("last_reporting_year_quarter").over(Window.partitionBy()))
    g = per_q.groupBy("match_reason").agg(
        F.sum("__n").cast("bigint").alias("n_companies"),
        F.coalesce(
            F.sum(F.when(F.col("last_reporting_year_quarter") == F.col("__newest"), F.col("__n"))), F.lit(0)
        ).cast("bigint").alias("n_reporting_newest_quarter"),
    )
    w = Window.orderBy(F.col("n_companies").desc(), F.col("match_reason").asc())
    return g.select("match_reason", "n_companies", "n_reporting_newest_quarter", F.row_number().over(w).cast("int").alias("rank"))


def ledger_shares(ledger: DataFrame) -> DataFrame:
    """Share of affected rows per quality rule, ranked."""
    s = ledger.withColumn("share", ratio("affected", "out_of"))
    w = Window.orderBy(F.col("share").desc_nulls_last(), F.col("area").asc(), F.col("rule_id").asc())
    return s.select("area", "rule_id", "affected", "out_of", "share", F.row_number().over(w).cast("int").alias("rank"))


# -- reference SQL (DuckDB) ----------------------------------------------------
# Formulations over the sector-region panel SQL, used in tests.


def _reference_sql() -> dict[str, str]:
    from firmlake.plans.marts import COMPANY_DIMENSION_SQL, SECTOR_REGION_QUARTER_SQL

    p = f"({SECTOR_REGION_QUARTER_SQL})"
    d = f"(SELECT * FROM {p} WHERE region_group <> 'Unknown')"
    metrics = " UNION ALL ".join(
        f"SELECT year_quarter, tax_year, quarter, region_group, section_code, section_name, '{m}' AS metric, "
        f"{m}::BIGINT AS total, {m}_matched_current_yoy AS cur, {m}_matched_previous_yoy AS prev FROM {d}"
        for m in GROWTH_METRICS
    )
    headline = f"""
WITH m AS ({metrics}),
q AS (
    SELECT year_quarter, sum(n_companies_reporting)::BIGINT AS n_companies_reporting,
        sum(turnover_of_employers)::DOUBLE / nullif(sum(employees_of_employers)::DOUBLE, 0) AS turnover_per_employee
    FROM {d} GROUP BY year_quarter
)
SELECT m.year_quarter, m.metric, sum(m.total)::BIGINT AS total,
    sum(m.cur)::DOUBLE / nullif(sum(m.prev)::DOUBLE, 0) - 1 AS growth_yoy,
    q.n_companies_reporting, q.turnover_per_employee
FROM m JOIN q USING (year_quarter) GROUP BY m.year_quarter, m.metric, q.n_companies_reporting, q.turnover_per_employee
"""
    quarters = f"""
SELECT year_quarter, CAST(tax_year AS VARCHAR) || ' Q' || CAST(quarter AS VARCHAR) AS label,
    row_number() OVER (ORDER BY year_quarter DESC) AS seq
FROM (SELECT DISTINCT year_quarter, tax_year, quarter FROM {p})
"""
    by_region = f"""
SELECT year_quarter, CAST(tax_year AS VARCHAR) || ' Q' || CAST(quarter AS VARCHAR) AS label, region_group, metric,
    sum(cur)::BIGINT AS cur, sum(prev)::BIGINT AS prev, sum(cur)::DOUBLE / sum(prev)::DOUBLE - 1 AS growth
FROM ({metrics}) GROUP BY year_quarter, tax_year, quarter, region_group, metric HAVING sum(prev) > 0
"""
    by_sector = f"""
WITH g AS (
    SELECT year_quarter, metric, section_code, min(section_name) AS section_name,
        sum(cur)::BIGINT AS cur, sum(prev)::BIGINT AS prev
    FROM ({metrics}) WHERE section_code <> '?' GROUP BY year_quarter, metric, section_code HAVING sum(prev) > 0
)
SELECT *, cur::DOUBLE / prev::DOUBLE - 1 AS growth,
    row_number() OVER (PARTITION BY year_quarter, metric ORDER BY cur::DOUBLE / prev::DOUBLE - 1 DESC, section_code) AS rank
FROM g
"""
    per_employee = f"""
WITH g AS (
    SELECT year_quarter, region_group, sum(turnover_of_employers)::BIGINT AS turnover_of_employers,
        sum(employees_of_employers)::BIGINT AS employees_of_employers
    FROM {d} GROUP BY year_quarter, region_group HAVING sum(employees_of_employers) > 0
)
SELECT *, turnover_of_employers::DOUBLE / employees_of_employers AS turnover_per_employee,
    row_number() OVER (PARTITION BY year_quarter
        ORDER BY turnover_of_employers::DOUBLE / employees_of_employers DESC, region_group) AS rank
FROM g
"""
    sums = ", ".join(f"sum({c})::BIGINT AS {c}" for c in ROLLUP_SUMS)
    rollup = f"""
SELECT *, employees_matched_current_yoy::DOUBLE / nullif(employees_matched_previous_yoy, 0) - 1 AS employees_growth_yoy,
    turnover_matched_current_yoy::DOUBLE / nullif(turnover_matched_previous_yoy, 0) - 1 AS turnover_growth_yoy
FROM (SELECT year_quarter, region_group, {sums} FROM {p} GROUP BY year_quarter, region_group)
"""
    search = f"""
SELECT row_number() OVER (ORDER BY is_in_register_now DESC, company_name ASC NULLS LAST, registry_code) AS rank,
    registry_code, company_name, is_in_register_now, section_code, region_group
FROM ({COMPANY_DIMENSION_SQL})
WHERE registry_code = 'kivi' OR contains(lower(company_name), 'kivi')
ORDER BY rank LIMIT 50
"""
    coverage = f"""
WITH c AS (SELECT * FROM join_coverage), q AS (SELECT max(last_reporting_year_quarter) AS q FROM c),
g AS (
    SELECT match_reason, count(*) AS n_companies,
        count(*) FILTER (WHERE last_reporting_year_quarter = (SELECT q FROM q)) AS n_reporting_newest_quarter
    FROM c GROUP BY match_reason
)
SELECT *, row_number() OVER (ORDER BY n_companies DESC, match_reason) AS rank FROM g
"""
    from firmlake.plans.reports import ANNUAL_FUNDAMENTALS_SQL

    profile = f"""
WITH c AS (SELECT min(registry_code) AS code FROM ({COMPANY_DIMENSION_SQL}) WHERE is_emta_company),
r AS (
    SELECT 'quarter' AS kind, registry_code, CAST(year_quarter AS VARCHAR) AS period, turnover::BIGINT AS value,
        NULL::VARCHAR AS status
    FROM company_quarter_facts WHERE registry_code = (SELECT code FROM c)
    UNION ALL
    SELECT 'register_version', registry_code, strftime(valid_from, '%Y-%m-%d'), NULL::BIGINT, status_code
    FROM register_history WHERE registry_code = (SELECT code FROM c)
    UNION ALL
    SELECT 'annual_report', registry_code, CAST(fiscal_year AS VARCHAR), CAST(trunc(revenue) AS BIGINT), NULL::VARCHAR
    FROM ({ANNUAL_FUNDAMENTALS_SQL}) WHERE registry_code = (SELECT code FROM c)
)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY period) AS seq, registry_code, period, value, status FROM r
"""
    return {
        "company_profile": profile,
        "headline_metrics": headline,
        "available_quarters": quarters,
        "growth_by_region": by_region,
        "growth_by_sector": by_sector,
        "turnover_per_employee": per_employee,
        "region_quarter_rollup": rollup,
        "company_search": search,
        "coverage_summary": coverage,
    }


_SQL = _reference_sql()
HEADLINE_METRICS_SQL = _SQL["headline_metrics"]
AVAILABLE_QUARTERS_SQL = _SQL["available_quarters"]
GROWTH_BY_REGION_SQL = _SQL["growth_by_region"]
GROWTH_BY_SECTOR_SQL = _SQL["growth_by_sector"]
TURNOVER_PER_EMPLOYEE_SQL = _SQL["turnover_per_employee"]
REGION_QUARTER_ROLLUP_SQL = _SQL["region_quarter_rollup"]
COMPANY_SEARCH_SQL = _SQL["company_search"]
COVERAGE_SUMMARY_SQL = _SQL["coverage_summary"]
COMPANY_PROFILE_SQL = _SQL["company_profile"]
