"""Tax releases: quarters across releases, latest values, revisions and attributes.

Every release republishes a company's recent quarters, so the same quarter
appears in many releases with revised values.  This module turns the wide
yearly rows into company-quarter rows and picks, revises and summarises them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.columns import distinct_from, quarter_end
from firmlake.functions.regions import region_group
from firmlake.operators.checks import check_unique
from firmlake.operators.latest import top_per_key
from firmlake.operators.reshape import unpivot_metrics, unpivot_periods
from firmlake.operators.sequence import DEFAULT_HOT_THRESHOLD, segmented_lag
from firmlake.plans.staging import QUARTERS

COMPANY = "Company"
METRICS = ("state_taxes", "labour_taxes", "turnover", "employees")
METRIC_TYPES = {"state_taxes": "bigint", "labour_taxes": "bigint", "turnover": "bigint", "employees": "int"}
QUARTER_KEY = ("registry_code", "tax_year", "quarter")
# Order of appearances of one company-quarter: release, then retrieval, then
# file line; source and snapshot only make ties deterministic.
APPEARANCE_ORDER = ("release_date", "_retrieved_at", "_source_row", "_source", "_snapshot_id")


def quarters_all_releases(staged: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """Exactly four rows per staged row, one per quarter, NULL values included.

    ``counts`` names further columns that ``staged`` has once per quarter.
    """
    long = unpivot_periods(
        staged,
        ids=["registry_code", "taxpayer_type", "tax_year", "release_date", "_source", "_snapshot_id", "_source_row", "_retrieved_at"],
        measures=METRIC_TYPES | dict.fromkeys(counts, "bigint"),
        periods=QUARTERS,
    )
    qend = quarter_end("tax_year", "quarter")
    has_any = F.lit(False)
    for m in METRICS:
        has_any = has_any | F.col(m).isNotNull()
    return long.select(
        "registry_code",
        "taxpayer_type",
        "tax_year",
        "quarter",
        (F.col("tax_year") * 10 + F.col("quarter")).cast("int").alias("year_quarter"),
        qend.alias("quarter_end_date"),
        "release_date",
        *METRICS,
        (qend < F.col("release_date")).alias("is_published"),
        has_any.alias("has_any_value"),
        "_source",
        "_snapshot_id",
        "_source_row",
        "_retrieved_at",
        *counts,
    )


def _published(quarter: int) -> Column:
    """Whether a staged row's release came after the end of its year's ``quarter``."""
    return quarter_end("tax_year", F.lit(quarter)) < F.col("release_date")


def quarters_latest(all_releases: DataFrame) -> DataFrame:
    """Newest published appearance of each company-quarter, winning whole.

    The winner is picked with a partial aggregate (``max_by``), so a code that
    holds a large share of all rows is reduced on the mappers.  The newest
    release of each tax year is a tiny aggregate (one row per year), broadcast
    back.
    """
    published = all_releases.where(F.col("is_published"))
    top = top_per_key(
        published.select(
            *QUARTER_KEY,
            "taxpayer_type",
            "year_quarter",
            "quarter_end_date",
            *METRICS,
            "has_any_value",
            "release_date",
            "_retrieved_at",
            "_source",
            "_snapshot_id",
            "_source_row",
        ),
        keys=QUARTER_KEY,
        order=APPEARANCE_ORDER,
        count_as="n_releases_seen",
    )
    return _with_newest_release(top, published)


def latest_of_staged(staged: DataFrame) -> DataFrame:
    """:func:`quarters_latest` of the quarters in ``staged``, picked before years are split into quarters.

    A release that publishes a quarter is followed only by releases that publish it too,
    so one row per code and year is the newest appearance of all its published quarters.
    """
    years = staged.where(_published(1))
    seen = {f"n_releases_seen_q{q}": F.count_if(_published(q)) for q in QUARTERS}
    measures = [f"{m}_q{q}" for m in METRICS for q in QUARTERS]
    rows = years.select("registry_code", "tax_year", "taxpayer_type", *APPEARANCE_ORDER, *measures)
    top = top_per_key(rows, keys=["registry_code", "tax_year"], order=APPEARANCE_ORDER, also=seen)
    quarters = quarters_all_releases(top, counts=["n_releases_seen"]).where(F.col("is_published"))
    return _with_newest_release(quarters, years)


def _with_newest_release(top: DataFrame, published: DataFrame) -> DataFrame:
    # A two-column aggregate, one row per tax year, broadcast back.  (Taking it
    # from the winners instead would recompute the whole winner aggregate.)
    newest = F.broadcast(published.groupBy("tax_year").agg(F.max("release_date").alias("__newest_release")))
    joined = top.join(newest, on="tax_year", how="left")
    return joined.select(
        *QUARTER_KEY,
        "taxpayer_type",
        "year_quarter",
        "quarter_end_date",
        *METRICS,
        "has_any_value",
        F.col("release_date").alias("value_release_date"),
        (F.col("release_date") == F.col("__newest_release")).alias("is_in_latest_release"),
        "n_releases_seen",
        "_source",
        "_snapshot_id",
        "_source_row",
    )


def company_quarters(latest: DataFrame) -> DataFrame:
    """Company rows of the latest values."""
    return latest.where(F.col("taxpayer_type") == COMPANY)


def company_attributes(staged: DataFrame, sections: DataFrame) -> DataFrame:
    """Name, sector and region of each taxpayer per release.

    The newest line per (code, release) wins; the 21-row section lookup is
    broadcast and joined on the upper-case section name.
    """
    top = top_per_key(
        staged.select(
            "registry_code",
            "release_date",
            "taxpayer_type",
            "taxpayer_name",
            "activity_section_name",
            "county",
            "municipality",
            "_retrieved_at",
            "_source_row",
            "_source",
            "_snapshot_id",
        ),
        keys=["registry_code", "release_date"],
        order=["_retrieved_at", "_source_row", "_source", "_snapshot_id"],
    )
    lookup = F.broadcast(
        sections.select(
            F.col("section_name_emta").alias("__name"),
            F.col("section_code"),
            F.col("section_short_name"),
        )
    )
    joined = top.join(lookup, F.upper(F.col("activity_section_name")) == F.col("__name"), "left")
    return joined.select(
        "registry_code",
        "release_date",
        "taxpayer_type",
        "taxpayer_name",
        "activity_section_name",
        "section_code",
        "section_short_name",
        "county",
        "municipality",
        region_group("county", "municipality").alias("region_group"),
    )


# Rows of one file line range that share a segment when a code is split.
SEGMENT_LINES = 100_000


def tax_revisions(all_releases: DataFrame, hot_threshold: int = DEFAULT_HOT_THRESHOLD) -> DataFrame:
    """Each change of a published value between consecutive appearances.

    The lag runs once on the wide rows (all four metrics together) and only the
    changed pairs are unpivoted, which shuffles a quarter of what unpivoting
    first would.  The lag is segmented, so a code shared by many units is
    spread over many tasks.
    """
    published = all_releases.where(F.col("is_published")).select(
        *QUARTER_KEY, "taxpayer_type", *APPEARANCE_ORDER, *[F.col(m).cast("bigint").alias(m) for m in METRICS]
    )
    # Never decreases along the appearance order, so it can split a hot code.
    segment = F.struct(
        F.col("release_date"),
        F.col("_retrieved_at"),
        F.floor(F.col("_source_row") / SEGMENT_LINES).alias("line_block"),
    )
    lagged = segmented_lag(
        published,
        keys=QUARTER_KEY,
        order=APPEARANCE_ORDER,
        cols=list(METRICS),
        segment=segment,
        prefix="prev_",
        hot_threshold=hot_threshold,
    ).where(F.col("has_prev"))
    pairs = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"prev_{m}").alias("previous_value"),
                F.col(m).alias("value"),
            )
            for m in METRICS
        ]
    )
    long = lagged.select(
        *QUARTER_KEY,
        "taxpayer_type",
        F.col("prev_release_date").alias("previous_release_date"),
        "release_date",
        "_source_row",
        "_snapshot_id",
        F.inline(pairs),
    ).where(distinct_from("previous_value", "value"))
    kind = (
        F.when(F.col("previous_value").isNull(), F.lit("null_to_value"))
        .when(F.col("value").isNull(), F.lit("value_to_null"))
        .otherwise(F.lit("changed"))
    )
    return long.select(
        "registry_code",
        "taxpayer_type",
        "tax_year",
        "quarter",
        "metric",
        "previous_release_date",
        "release_date",
        "previous_value",
        "value",
        kind.alias("revision_kind"),
        (F.col("value") - F.col("previous_value")).alias("delta"),
        "_source_row",
        "_snapshot_id",
    )


def revisions_summary(revisions: DataFrame) -> DataFrame:
    """Company revisions counted and summed by release pair, period, metric and kind."""
    return (
        revisions.where(F.col("taxpayer_type") == COMPANY)
        .groupBy("previous_release_date", "release_date", "tax_year", "quarter", "metric", "revision_kind")
        .agg(
            F.count(F.lit(1)).alias("n_revisions"),
            F.sum("delta").alias("net_delta"),
            F.sum(F.abs("delta")).alias("gross_delta"),
        )
    )


def unpublished_quarters(all_releases: DataFrame) -> DataFrame:
    """Per release file: quarter rows, unpublished ones, and published ones without any value."""
    return all_releases.groupBy("_source", "release_date").agg(
        F.count(F.lit(1)).alias("n_quarter_rows"),
        F.count_if(~F.col("is_published")).alias("n_unpublished"),
        F.count_if(F.col("is_published") & ~F.col("has_any_value")).alias("n_published_without_value"),
    )


def dropped_companies(company_latest: DataFrame) -> DataFrame:
    """Companies none of whose quarters is in the newest release of its year."""
    agg = company_latest.groupBy("registry_code").agg(
        F.count(F.lit(1)).alias("n_quarters"),
        F.max("value_release_date").alias("last_value_release_date"),
        F.max(F.when(F.col("has_any_value"), F.col("year_quarter"))).alias("last_year_quarter"),
        F.bool_or(F.coalesce(F.col("is_in_latest_release"), F.lit(False))).alias("__any_latest"),
    )
    return agg.where(~F.col("__any_latest")).drop("__any_latest")


def complete_year_totals(company_latest: DataFrame) -> DataFrame:
    """Yearly sums (and mean headcount), each only when all four quarters are known."""

    def complete(m: str, fn) -> F.Column:
        return F.when(F.count(m) == 4, fn(m))

    return company_latest.groupBy("registry_code", "tax_year").agg(
        F.count(F.lit(1)).alias("n_quarter_rows"),
        complete("turnover", F.sum).cast("bigint").alias("turnover_year"),
        complete("labour_taxes", F.sum).cast("bigint").alias("labour_taxes_year"),
        complete("state_taxes", F.sum).cast("bigint").alias("state_taxes_year"),
        complete("employees", F.avg).cast("double").alias("employees_avg"),
    )


def metric_unpivot(company_latest: DataFrame) -> DataFrame:
    """One row per company, quarter and metric, NULLs kept."""
    return unpivot_metrics(company_latest, list(QUARTER_KEY), list(METRICS), value_type="bigint")


def tax_grain_violations(staged: DataFrame) -> DataFrame:
    """Staged keys (code, year, release, file) held by more than one row."""
    return check_unique(staged, ["registry_code", "tax_year", "release_date", "_source"])


def period_pairs(quarters: DataFrame, within: tuple[str, ...] = ("registry_code",)) -> DataFrame:
    """Attach the same company's values from exactly one year and one quarter earlier.

    A range frame on ``tax_year * 4 + quarter`` looks at one exact offset, so a
    missing period gives NULL instead of an older row.  The window is per
    company and bounded by its number of quarters.  ``within`` names the columns
    that tell one timeline from another.
    """
    idx = F.col("tax_year") * 4 + F.col("quarter")
    w = Window.partitionBy(*within).orderBy(idx)
    year_ago = w.rangeBetween(-4, -4)
    quarter_ago = w.rangeBetween(-1, -1)
    return quarters.select(
        *quarters.columns,
        F.first("employees").over(year_ago).alias("employees_prev_year"),
        F.first("turnover").over(year_ago).alias("turnover_prev_year"),
        F.first("labour_taxes").over(year_ago).alias("labour_taxes_prev_year"),
        F.first("employees").over(quarter_ago).alias("employees_prev_quarter"),
    )


# -- reference SQL (DuckDB) ----------------------------------------------------
# Formulations over the raw lake table ``tax_release_rows`` used to
# test the jobs above.  Windows and self-joins are fine here: they run on test
# data only.

_MEASURE_CASTS = ",\n        ".join(
    f"CAST({m}_q{q} AS {'INTEGER' if m == 'employees' else 'BIGINT'}) AS {m}_q{q}"
    for m in ("state_taxes", "labour_taxes", "turnover", "employees")
    for q in (1, 2, 3, 4)
)
_QUARTER_SELECTS = "\n    UNION ALL\n    ".join(
    f"SELECT registry_code, taxpayer_type, tax_year, {q} AS quarter, release_date, "
    f"state_taxes_q{q} AS state_taxes, labour_taxes_q{q} AS labour_taxes, turnover_q{q} AS turnover, "
    f"employees_q{q} AS employees, _source, _snapshot_id, _source_row, _retrieved_at FROM staged"
    for q in (1, 2, 3, 4)
)

STAGED_TAX_SQL = f"""
    SELECT registry_code, taxpayer_type,
        nullif(trim(taxpayer_name), '') AS taxpayer_name,
        nullif(trim(activity), '') AS activity_section_name,
        nullif(trim(county), '') AS county_raw,
        nullif(trim(regexp_extract(county, '^([^(]+)\\(', 1)), '') AS county,
        nullif(trim(regexp_extract(county, '\\(\\s*([^)]+?)\\s*\\)\\s*$', 1)), '') AS municipality,
        CAST(tax_year AS INTEGER) AS tax_year,
        strptime(data_date, '%d.%m.%Y')::DATE AS release_date,
        {_MEASURE_CASTS},
        _source, _snapshot_id, _source_row, _retrieved_at
    FROM tax_release_rows
    WHERE taxpayer_type IS NOT NULL AND taxpayer_type NOT IN ('Self-employed person', 'Non-resident')
"""

QUARTERS_ALL_RELEASES_SQL = f"""
WITH staged AS ({STAGED_TAX_SQL}),
q AS (
    {_QUARTER_SELECTS}
)
SELECT registry_code, taxpayer_type, tax_year, quarter, tax_year * 10 + quarter AS year_quarter,
    last_day(make_date(tax_year, quarter * 3, 1)) AS quarter_end_date, release_date,
    state_taxes, labour_taxes, turnover, employees,
    last_day(make_date(tax_year, quarter * 3, 1)) < release_date AS is_published,
    (state_taxes IS NOT NULL OR labour_taxes IS NOT NULL OR turnover IS NOT NULL OR employees IS NOT NULL) AS has_any_value,
    _source, _snapshot_id, _source_row, _retrieved_at
FROM q
"""

COMPANY_ATTRIBUTES_SQL = f"""
WITH staged AS ({STAGED_TAX_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY registry_code, release_date
        ORDER BY _retrieved_at DESC, _source_row DESC, _source DESC, _snapshot_id DESC) AS rn
    FROM staged
)
SELECT r.registry_code, r.release_date, r.taxpayer_type, r.taxpayer_name, r.activity_section_name,
    s.section_code, s.section_short_name, r.county, r.municipality,
    CASE WHEN r.county IS NULL THEN 'Unknown'
         WHEN trim(r.county) = 'Harju' AND trim(r.municipality) = 'Tallinn' THEN 'Tallinn'
         WHEN trim(r.county) = 'Harju' THEN 'Harju (excl. Tallinn)'
         WHEN trim(r.county) = 'Tartu' AND trim(r.municipality) = 'Tartu linn' THEN 'Tartu city'
         ELSE 'Rest of Estonia' END AS region_group
FROM ranked r LEFT JOIN activity_sections s ON upper(r.activity_section_name) = s.section_name_emta
WHERE rn = 1
"""

# Over the result of the revisions job.
REVISIONS_SUMMARY_SQL = """
SELECT previous_release_date, release_date, tax_year, quarter, metric, revision_kind,
    count(*) AS n_revisions, sum(delta) AS net_delta, sum(abs(delta)) AS gross_delta
FROM tax_revisions WHERE taxpayer_type = 'Company'
GROUP BY ALL
"""

UNPUBLISHED_QUARTERS_SQL = f"""
SELECT _source, release_date, count(*) AS n_quarter_rows,
    count(*) FILTER (WHERE NOT is_published) AS n_unpublished,
    count(*) FILTER (WHERE is_published AND NOT has_any_value) AS n_published_without_value
FROM ({QUARTERS_ALL_RELEASES_SQL}) GROUP BY ALL
"""

_COMPANY_LATEST = "(SELECT * FROM quarters_latest WHERE taxpayer_type = 'Company')"

DROPPED_COMPANIES_SQL = f"""
SELECT registry_code, count(*) AS n_quarters, max(value_release_date) AS last_value_release_date,
    max(year_quarter) FILTER (WHERE has_any_value) AS last_year_quarter
FROM {_COMPANY_LATEST}
GROUP BY registry_code HAVING NOT bool_or(coalesce(is_in_latest_release, false))
"""

COMPLETE_YEAR_TOTALS_SQL = f"""
SELECT registry_code, tax_year, count(*) AS n_quarter_rows,
    CASE WHEN count(turnover) = 4 THEN sum(turnover) END::BIGINT AS turnover_year,
    CASE WHEN count(labour_taxes) = 4 THEN sum(labour_taxes) END::BIGINT AS labour_taxes_year,
    CASE WHEN count(state_taxes) = 4 THEN sum(state_taxes) END::BIGINT AS state_taxes_year,
    CASE WHEN count(employees) = 4 THEN avg(employees) END::DOUBLE AS employees_avg
FROM {_COMPANY_LATEST} GROUP BY ALL
"""

METRIC_UNPIVOT_SQL = f"""
SELECT registry_code, tax_year, quarter, metric, value FROM (
    SELECT registry_code, tax_year, quarter, state_taxes, labour_taxes, turnover,
        CAST(employees AS BIGINT) AS employees FROM {_COMPANY_LATEST}
) UNPIVOT INCLUDE NULLS (value FOR metric IN (state_taxes, labour_taxes, turnover, employees))
"""

TAX_GRAIN_VIOLATIONS_SQL = f"""
SELECT registry_code, tax_year, release_date, _source, count(*) AS n_rows
FROM ({STAGED_TAX_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

PERIOD_PAIRS_SQL = f"""
WITH c AS {_COMPANY_LATEST}
SELECT c.registry_code, c.tax_year, c.quarter, c.employees, c.turnover, c.labour_taxes,
    y.employees AS employees_prev_year, y.turnover AS turnover_prev_year, y.labour_taxes AS labour_taxes_prev_year,
    p.employees AS employees_prev_quarter
FROM c
LEFT JOIN c y ON y.registry_code = c.registry_code AND y.tax_year = c.tax_year - 1 AND y.quarter = c.quarter
LEFT JOIN c p ON p.registry_code = c.registry_code
    AND p.tax_year * 4 + p.quarter = c.tax_year * 4 + c.quarter - 1
"""
