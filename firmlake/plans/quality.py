"""Data contracts and the data-quality ledger of the company warehouse.

Every check returns a small DataFrame of violations or counts.  Checks on one
table share a single aggregate where they can, so the contract suite costs
about one scan per table; nothing is collected until the caller acts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.columns import full_match
from firmlake.operators.checks import (
    check_accepted_values,
    check_expression,
    check_relationship,
    check_row_conservation,
    check_scd2,
    check_unique,
    not_null_counts,
)
from firmlake.plans.reports import PDF
from firmlake.plans.warehouse import Warehouse

# Taxpayer types accepted after the privacy rule.
ACCEPTED_TAXPAYER_TYPES = (
    "Company",
    "Non-profit association",
    "Foundation",
    "Government or state authority",
    "International organisation located in Estonia",
)
# Register status codes: registered, in liquidation, deleted.
ACCEPTED_STATUS_CODES = ("R", "L", "N")
# A registry code is exactly eight digits.
REGISTRY_CODE_PATTERN = "[0-9]{8}"
# Sources whose conversion drops privacy rows.
PRIVACY_SOURCES = ("rik_basic", "emta_current", "emta_history")


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def not_null_violations(w: Warehouse) -> DataFrame:
    """NULL counts of the columns staged tables declare never NULL; one row per check."""

    def table(name: str, df: DataFrame, cols: list[str], where: Column | None = None) -> DataFrame:
        return not_null_counts(df, cols, where).select(F.lit(name).alias("table_name"), "*")

    parts = [
        table("stage_taxpayer_years", w.staged_tax_years, ["registry_code", "tax_year", "release_date"]),
        table("stage_companies", w.staged_companies, ["registry_code", "snapshot_date"]),
        table("stage_annual_reports", w.staged_reports, ["report_id", "registry_code", "fiscal_year"]),
        table("stage_report_elements", w.staged_elements, ["element_code"], F.col("table_name") != PDF),
    ]
    return _union(parts).select(
        "table_name", "column_name", "n_rows", "n_violations", (F.col("n_violations") == 0).alias("passes")
    )


def accepted_values_violations(w: Warehouse) -> DataFrame:
    """Values outside the accepted lists, with row counts; NULL passes."""
    tax = check_accepted_values(w.staged_tax_years, "taxpayer_type", ACCEPTED_TAXPAYER_TYPES).select(
        F.lit("stage_taxpayer_years").alias("table_name"), F.lit("taxpayer_type").alias("column_name"), "value", "n_rows"
    )
    reg = check_accepted_values(w.staged_companies, "status_code", ACCEPTED_STATUS_CODES).select(
        F.lit("stage_companies").alias("table_name"), F.lit("status_code").alias("column_name"), "value", "n_rows"
    )
    return tax.unionByName(reg)


def relationship_violations(w: Warehouse) -> DataFrame:
    """Element report ids (all releases) that match no staged annual report."""
    return check_relationship(w.staged_elements, "report_id", w.staged_reports, "element_report_id")


def expression_violations(w: Warehouse) -> DataFrame:
    """Rows whose registry code is not exactly eight digits; NULL fails."""

    def rows(name: str, df: DataFrame) -> DataFrame:
        bad = check_expression(df, full_match("registry_code", REGISTRY_CODE_PATTERN))
        return bad.select(F.lit(name).alias("table_name"), "_snapshot_id", "_source_row", "registry_code")

    return rows("stage_taxpayer_years", w.staged_tax_years).unionByName(rows("stage_companies", w.staged_companies))


def scd2_integrity_check(w: Warehouse) -> DataFrame:
    """SCD2 violations of the register history; no rows means valid."""
    return check_scd2(w.register_history, "registry_code")


def row_conservation_check(w: Warehouse) -> DataFrame:
    """The unpivot quadruples rows; enrichment keeps the company-quarter count."""
    return check_row_conservation("unpivot", w.staged_tax_years, w.quarters_all_releases, 4).unionByName(
        check_row_conservation("enrichment", w.company_quarters, w.company_quarter_facts, 1)
    )


def _rule(area: str, rule_id: str, affected: Column, out_of: Column) -> Column:
    return F.struct(
        F.lit(area).alias("area"),
        F.lit(rule_id).alias("rule_id"),
        affected.cast("bigint").alias("affected"),
        out_of.cast("bigint").alias("out_of"),
    )


def _rules(df: DataFrame, rules: list[Column]) -> DataFrame:
    """One aggregate over ``df`` producing one ledger row per rule."""
    return df.agg(F.array(*rules).alias("__r")).select(F.inline("__r"))


def data_quality_ledger(w: Warehouse, catalog: DataFrame) -> DataFrame:
    """Fourteen rules with affected and out-of counts; one aggregate per input table."""
    conv = catalog.where(F.col("source").isin(*PRIVACY_SOURCES))
    L = w.company_quarters
    revisions = w.tax_revisions
    values = w.element_values
    links = w.report_link_coverage
    coverage = w.join_coverage
    n = F.count(F.lit(1))
    # The tax rules read three tables; one tagged union feeds a single aggregate,
    # so each table is computed once.
    tax_rows = (
        w.quarters_all_releases.select(
            F.lit("Q").alias("__t"),
            "is_published",
            F.lit(None).cast("boolean").alias("has_any_value"),
            F.lit(None).cast("int").alias("employees"),
            F.lit(None).cast("bigint").alias("turnover"),
            F.lit(None).cast("boolean").alias("is_in_latest_release"),
        )
        .unionByName(
            L.select(
                F.lit("L").alias("__t"),
                F.lit(None).cast("boolean").alias("is_published"),
                "has_any_value",
                "employees",
                "turnover",
                "is_in_latest_release",
            )
        )
        .unionByName(
            revisions.select(
                F.lit("R").alias("__t"),
                *[F.lit(None).cast(t).alias(c) for c, t in (
                    ("is_published", "boolean"),
                    ("has_any_value", "boolean"),
                    ("employees", "int"),
                    ("turnover", "bigint"),
                    ("is_in_latest_release", "boolean"),
                )],
            )
        )
    )
    q, l, r = (F.col("__t") == "Q"), (F.col("__t") == "L"), (F.col("__t") == "R")
    parts = [
        _rules(conv, [_rule("ingestion", "conversion_drops", F.sum("rows_dropped"), F.sum("rows_total"))]),
        _rules(
            tax_rows,
            [
                _rule("emta", "unpublished", F.count_if(q & ~F.col("is_published")), F.count_if(q)),
                _rule("emta", "no_value", F.count_if(l & ~F.col("has_any_value")), F.count_if(l)),
                _rule("emta", "null_headcount", F.count_if(l & F.col("employees").isNull()), F.count_if(l)),
                _rule("emta", "negative_turnover", F.count_if(l & (F.col("turnover") < 0)), F.count_if(l & F.col("turnover").isNotNull())),
                _rule("emta", "not_in_latest", F.count_if(l & ~F.col("is_in_latest_release")), F.count_if(l)),
                # Every revision (all types and metrics) against the company quarters.
                _rule("emta", "revisions", F.count_if(r), F.count_if(l)),
            ],
        ),
        _rules(
            values,
            [
                _rule("annual_reports", "identical_copies", F.count_if(F.col("resolution") == "identical_copies"), n),
                _rule("annual_reports", "conflicts", F.count_if(F.col("resolution") == "conflict"), n),
            ],
        ),
        _rules(
            links,
            [
                _rule("annual_reports", "pdf_rows", F.sum("n_pdf_rows"), F.sum("n_element_rows")),
                _rule(
                    "annual_reports",
                    "no_elements",
                    F.count_if(F.col("link_status") == "report_without_elements"),
                    F.count("report_id"),
                ),
                _rule(
                    "annual_reports",
                    "pdf_only",
                    F.count_if(F.col("link_status") == "pdf_elements_only"),
                    F.count("report_id"),
                ),
                _rule("annual_reports", "orphan_ids", F.count_if(F.col("link_status") == "elements_without_report"), n),
            ],
        ),
        _rules(coverage, [_rule("join", "unmatched", F.count_if(~F.col("is_matched")), n)]),
    ]
    return _union(parts)


# -- contract report -----------------------------------------------------------


def _count_check(layer: str, table: str, check: str, column: str | None, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("n_violations")).select(
        F.lit(layer).alias("layer"),
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        F.col("n_violations").cast("bigint").alias("n_violations"),
    )


def _unparsable(text: str, parsed: Column) -> Column:
    """True when ``text`` holds a value that the staging cast cannot read."""
    return F.col(text).isNotNull() & parsed.isNull()


def _dmy(c: str) -> Column:
    return F.try_to_timestamp(F.col(c), F.lit("d.M.yyyy"))


def cast_failures(w: Warehouse) -> DataFrame:
    """Raw values that the strict staging casts would reject, per table and column.

    A strict cast fails the job only when the value is read; a plan that prunes
    the column (a plain count) never sees it.  This check reads every cast
    column once per table with ``try_cast`` and counts text that does not
    parse.  Returns ``table_name``, ``column_name``, ``n_violations``.
    """
    from firmlake.plans.staging import TAX_MEASURES, register_privacy_keep, tax_privacy_keep

    def per_table(name: str, df: DataFrame, checks: list[tuple[str, Column]]) -> DataFrame:
        pairs = F.array(
            *[F.struct(F.lit(col).alias("column_name"), F.count_if(bad).cast("bigint").alias("n_violations")) for col, bad in checks]
        )
        return df.agg(pairs.alias("__p")).select(F.lit(name).alias("table_name"), F.inline("__p"))

    tax_checks = [("tax_year", _unparsable("tax_year", F.col("tax_year").try_cast("int"))), ("data_date", _unparsable("data_date", _dmy("data_date")))]
    for m in TAX_MEASURES:
        t = "int" if m == "employees" else "bigint"
        for q in (1, 2, 3, 4):
            c = f"{m}_q{q}"
            tax_checks.append((c, _unparsable(c, F.col(c).try_cast(t))))
    report_checks = [
        ("aruandeaasta", _unparsable("aruandeaasta", F.col("aruandeaasta").try_cast("int"))),
        *[(c, _unparsable(c, _dmy(c))) for c in ("period_start", "period_end", "esitatud_kpv")],
    ]
    element_value = F.col("vaartus").try_cast("decimal(18,2)")
    parts = [
        per_table("stage_taxpayer_years", w.raw("tax_release_rows").where(tax_privacy_keep()), tax_checks),
        per_table(
            "stage_companies",
            w.raw("register_rows").where(register_privacy_keep()),
            [("ettevotja_esmakande_kpv", _unparsable("ettevotja_esmakande_kpv", _dmy("ettevotja_esmakande_kpv")))],
        ),
        per_table("stage_annual_reports", w.raw("report_rows"), report_checks),
        per_table(
            "stage_report_elements",
            w.raw("element_rows").where(F.col("tabel") != "PDF"),
            [("vaartus", _unparsable("vaartus", element_value))],
        ),
    ]
    return _union(parts)


def mart_contract_checks(w: Warehouse) -> DataFrame:
    """Violations of the contracts on intermediate tables and marts; one row per check.

    A row violates a condition that is false or NULL for it.  ``grain`` counts
    key values that occur more than once.
    """

    def conditions(name: str, df: DataFrame, checks: dict[str, Column]) -> DataFrame:
        counts = F.array(
            *[
                F.struct(F.lit(check).alias("check_name"), F.count_if(~F.coalesce(ok, F.lit(False))).alias("n_violations"))
                for check, ok in checks.items()
            ]
        )
        return df.agg(counts.alias("__c")).select(F.lit(name).alias("table_name"), F.inline("__c"))

    def grain(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        repeated = df.groupBy(*keys).count().where("count > 1").agg(F.count(F.lit(1)).alias("n_violations"))
        return repeated.select(F.lit(name).alias("table_name"), F.lit("grain").alias("check_name"), "n_violations")

    c = F.col
    sections = w.sections.select(c("section_code").alias("__code")).where("__code is not null").distinct()
    facts = w.company_quarter_facts.join(sections, c("section_code") == c("__code"), "left")
    return _union(
        [
            conditions(
                "quarters_all_releases", w.quarters_all_releases, {"unpublished_empty": c("is_published") | ~c("has_any_value")}
            ),
            conditions(
                "company_quarter_facts",
                facts,
                {
                    "section_exists": (c("section_code") == "?") | c("__code").isNotNull(),
                    "basis_accepted": c("register_attributes_basis").isin(
                        "as_of_quarter_end", "earliest_known_version", "not_in_register_snapshots"
                    ),
                    "attributes_dated": c("attributes_release_date").isNotNull(),
                },
            ),
            conditions(
                "register_history",
                w.register_history,
                {"period_positive": c("valid_to").isNull() | (c("valid_to") > c("valid_from"))},
            ),
            conditions(
                "element_values",
                w.element_values,
                {
                    "resolution_accepted": c("resolution").isin("single", "identical_copies", "conflict"),
                    "conflict_without_value": c("value").isNull() == (c("resolution") == "conflict"),
                },
            ),
            conditions(
                "report_link_coverage",
                w.report_link_coverage,
                {
                    "link_status_accepted": c("link_status").isin(
                        "linked", "report_without_elements", "pdf_elements_only", "elements_without_report"
                    )
                },
            ),
            conditions(
                "sector_region_quarter",
                w.sector_region_quarter,
                {"matched_within_total": F.coalesce("employees", F.lit(0)) >= F.coalesce("employees_matched_current_yoy", F.lit(0))},
            ),
            conditions(
                "annual_fundamentals",
                w.annual_fundamentals,
                {"fte_not_negative": c("fte_employees").isNull() | (c("fte_employees") >= 0)},
            ),
            grain("annual_fundamentals", w.annual_fundamentals, ["report_id"]),
            grain("sector_fundamentals_year", w.sector_fundamentals_year, ["fiscal_year", "section_code"]),
            grain("tax_vs_annual_report", w.tax_vs_annual_report, ["registry_code", "fiscal_year"]),
        ]
    )


def contract_report(w: Warehouse) -> DataFrame:
    """Violation count of every declared contract on staging, intermediate and mart tables.

    One row per check: ``layer``, ``table_name``, ``check_name``,
    ``column_name`` and ``n_violations`` with ``passes``.  Any failing check
    blocks publication.
    """
    return _union(contract_checks(w))


def contract_checks(w: Warehouse, at_once: int = 6) -> list[DataFrame]:
    """:func:`contract_report` in parts of a few checks, whose plans stay small."""
    nn = not_null_violations(w).select(
        F.lit("staging").alias("layer"),
        "table_name",
        F.lit("not_null").alias("check_name"),
        "column_name",
        "n_violations",
    )
    accepted = accepted_values_violations(w)
    grains = [
        ("staging", "stage_taxpayer_years", ["registry_code", "tax_year", "release_date", "_source"], w.staged_tax_years),
        ("staging", "stage_companies", ["_snapshot_id", "_source_row"], w.staged_companies),
        ("staging", "stage_annual_reports", ["_snapshot_id", "_source_row"], w.staged_reports),
        ("intermediate", "quarters_all_releases", ["_source", "_snapshot_id", "_source_row", "quarter"], w.quarters_all_releases),
        ("intermediate", "quarters_latest", ["registry_code", "tax_year", "quarter"], w.quarters_latest),
        ("intermediate", "company_attributes", ["registry_code", "release_date"], w.company_attributes),
        ("intermediate", "register_history", ["registry_code", "version_number"], w.register_history),
        ("intermediate", "annual_reports_latest", ["registry_code", "fiscal_year"], w.annual_reports_latest),
        ("intermediate", "element_values", ["element_report_id", "element_code"], w.element_values),
        ("mart", "company_quarter_facts", ["registry_code", "tax_year", "quarter"], w.company_quarter_facts),
        (
            "mart",
            "sector_region_quarter",
            ["year_quarter", "section_code", "region_group", "county"],
            w.sector_region_quarter,
        ),
        ("mart", "company_dimension", ["registry_code"], w.company_dimension),
        ("mart", "join_coverage", ["registry_code"], w.join_coverage),
        ("mart", "annual_fundamentals", ["registry_code", "fiscal_year"], w.annual_fundamentals),
    ]
    parts = [nn]
    parts.append(
        cast_failures(w).select(
            F.lit("staging").alias("layer"),
            "table_name",
            F.lit("castable").alias("check_name"),
            "column_name",
            "n_violations",
        )
    )
    parts.append(
        _count_check(
            "staging",
            "stage_taxpayer_years",
            "accepted_values",
            "taxpayer_type",
            accepted.where(F.col("column_name") == "taxpayer_type"),
        )
    )
    parts.append(
        _count_check(
            "staging", "stage_companies", "accepted_values", "status_code", accepted.where(F.col("column_name") == "status_code")
        )
    )
    parts.append(
        _count_check("staging", "stage_report_elements", "relationship", "report_id", relationship_violations(w))
    )
    parts.append(_count_check("staging", "all", "expression", "registry_code", expression_violations(w)))
    for layer, table, cols, df in grains:
        parts.append(_count_check(layer, table, "unique", ",".join(cols), check_unique(df, cols)))
    parts.append(_count_check("intermediate", "register_history", "scd2", None, scd2_integrity_check(w)))
    parts.append(
        _count_check("intermediate", "quarters_all_releases", "row_conservation", None, row_conservation_check(w).where(~F.col("passes")))
    )
    parts.append(
        _count_check("mart", "join_coverage", "match_rate", None, w.register_match_rate.where(~F.col("passes")))
    )
    parts.append(
        _count_check(
            "seed",
            "activity_sections",
            "not_null",
            "section_code",
            w.sections.where(F.col("section_code").isNull()),
        )
    )
    parts.append(_count_check("seed", "activity_sections", "unique", "section_code", check_unique(w.sections, ["section_code"])))
    declared = mart_contract_checks(w).withColumn("layer", F.lit("mart")).withColumn("column_name", F.lit(None).cast("string"))
    groups = [_union(parts[i : i + at_once]) for i in range(0, len(parts), at_once)]
    return [g.withColumn("passes", F.col("n_violations") == 0) for g in [*groups, declared.select(parts[0].columns)]]


def publication_gate(w: Warehouse) -> DataFrame:
    """One row per gating check with ``passes``; publication needs every one to pass."""
    nn = not_null_violations(w).agg(F.bool_and("passes").alias("passes")).select(F.lit("not_null").alias("check_name"), "passes")

    def empty(name: str, df: DataFrame) -> DataFrame:
        return df.agg((F.count(F.lit(1)) == 0).alias("passes")).select(F.lit(name).alias("check_name"), "passes")

    parts = [
        nn,
        empty("accepted_values", accepted_values_violations(w)),
        empty("relationship", relationship_violations(w)),
        empty("expression", expression_violations(w)),
        empty("scd2", scd2_integrity_check(w)),
        row_conservation_check(w).agg(F.bool_and("passes").alias("passes")).select(F.lit("row_conservation").alias("check_name"), "passes"),
        w.register_match_rate.agg(F.bool_and("passes").alias("passes")).select(F.lit("match_rate").alias("check_name"), "passes"),
    ]
    return _union(parts)



# -- reference SQL (DuckDB) ----------------------------------------------------
# Formulations over the raw tables, used to test the checks above.


def _reference_sql() -> dict[str, str]:
    from firmlake.plans.register import STAGED_COMPANIES_SQL
    from firmlake.plans.reports import ELEMENT_VALUES_SQL, STAGED_ELEMENTS_SQL, STAGED_REPORTS_SQL
    from firmlake.plans.tax import QUARTERS_ALL_RELEASES_SQL, STAGED_TAX_SQL
    from firmlake.sources.manifest import SNAPSHOT_CATALOG_SQL

    def nn(table, sql, col, where="true"):
        return (
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {col} IS NULL) AS n_violations, "
            f"count(*) FILTER (WHERE {col} IS NULL) = 0 AS passes FROM ({sql}) WHERE {where}"
        )

    not_null = " UNION ALL ".join(
        [
            nn("stage_taxpayer_years", STAGED_TAX_SQL, c) for c in ("registry_code", "tax_year", "release_date")
        ]
        + [nn("stage_companies", STAGED_COMPANIES_SQL, c) for c in ("registry_code", "snapshot_date")]
        + [nn("stage_annual_reports", STAGED_REPORTS_SQL, c) for c in ("report_id", "registry_code", "fiscal_year")]
        + [nn("stage_report_elements", STAGED_ELEMENTS_SQL, "element_code", "table_name <> 'PDF'")]
    )
    types = ", ".join(f"'{t}'" for t in ACCEPTED_TAXPAYER_TYPES)
    codes = ", ".join(f"'{c}'" for c in ACCEPTED_STATUS_CODES)
    accepted = f"""
SELECT 'stage_taxpayer_years' AS table_name, 'taxpayer_type' AS column_name, taxpayer_type AS value, count(*) AS n_rows
FROM ({STAGED_TAX_SQL}) WHERE taxpayer_type NOT IN ({types}) GROUP BY taxpayer_type
UNION ALL
SELECT 'stage_companies', 'status_code', status_code, count(*)
FROM ({STAGED_COMPANIES_SQL}) WHERE status_code NOT IN ({codes}) GROUP BY status_code
"""
    relationship = f"""
SELECT report_id, count(*) AS n_rows FROM ({STAGED_ELEMENTS_SQL}) e
WHERE report_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({STAGED_REPORTS_SQL}) r WHERE r.element_report_id = e.report_id)
GROUP BY report_id
"""
    expression = f"""
SELECT 'stage_taxpayer_years' AS table_name, _snapshot_id, _source_row, registry_code FROM ({STAGED_TAX_SQL})
WHERE NOT coalesce(regexp_full_match(registry_code, '[0-9]{{8}}'), false)
UNION ALL
SELECT 'stage_companies', _snapshot_id, _source_row, registry_code FROM ({STAGED_COMPANIES_SQL})
WHERE NOT coalesce(regexp_full_match(registry_code, '[0-9]{{8}}'), false)
"""
    scd2 = f"""
WITH h AS (SELECT * FROM register_history)
SELECT registry_code, 'current_count' AS problem, CAST(count(*) FILTER (WHERE is_current) AS VARCHAR) AS detail
FROM h GROUP BY registry_code HAVING count(*) FILTER (WHERE is_current) <> 1
UNION ALL
SELECT registry_code, 'gap_or_overlap', CAST(version_number AS VARCHAR) FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY registry_code ORDER BY valid_from, version_number) AS nf FROM h
) WHERE valid_to IS DISTINCT FROM nf
"""
    company_latest = "(SELECT * FROM quarters_latest WHERE taxpayer_type = 'Company')"
    conservation = f"""
SELECT 'unpivot' AS check_name, (SELECT count(*) FROM ({STAGED_TAX_SQL})) AS rows_before,
    (SELECT count(*) FROM ({QUARTERS_ALL_RELEASES_SQL})) AS rows_after, 4 AS factor,
    (SELECT count(*) FROM ({QUARTERS_ALL_RELEASES_SQL})) = 4 * (SELECT count(*) FROM ({STAGED_TAX_SQL})) AS passes
UNION ALL
SELECT 'enrichment', (SELECT count(*) FROM {company_latest}), (SELECT count(*) FROM company_quarter_facts), 1,
    (SELECT count(*) FROM company_quarter_facts) = (SELECT count(*) FROM {company_latest})
"""
    sources = ", ".join(f"'{s}'" for s in PRIVACY_SOURCES)
    ledger = f"""
WITH l AS {company_latest}, v AS ({ELEMENT_VALUES_SQL}), k AS (SELECT * FROM report_link_coverage), c AS (SELECT * FROM join_coverage),
q AS ({QUARTERS_ALL_RELEASES_SQL}), cat AS (SELECT * FROM ({SNAPSHOT_CATALOG_SQL}) WHERE source IN ({sources}))
SELECT 'ingestion' AS area, 'conversion_drops' AS rule_id, (SELECT sum(rows_dropped) FROM cat)::BIGINT AS affected,
    (SELECT sum(rows_total) FROM cat)::BIGINT AS out_of
UNION ALL SELECT 'emta', 'unpublished', (SELECT count(*) FILTER (WHERE NOT is_published) FROM q), (SELECT count(*) FROM q)
UNION ALL SELECT 'emta', 'no_value', (SELECT count(*) FILTER (WHERE NOT has_any_value) FROM l), (SELECT count(*) FROM l)
UNION ALL SELECT 'emta', 'null_headcount', (SELECT count(*) FILTER (WHERE employees IS NULL) FROM l), (SELECT count(*) FROM l)
UNION ALL SELECT 'emta', 'negative_turnover', (SELECT count(*) FILTER (WHERE turnover < 0) FROM l), (SELECT count(turnover) FROM l)
UNION ALL SELECT 'emta', 'not_in_latest', (SELECT count(*) FILTER (WHERE NOT is_in_latest_release) FROM l), (SELECT count(*) FROM l)
UNION ALL SELECT 'emta', 'revisions', (SELECT count(*) FROM tax_revisions), (SELECT count(*) FROM l)
UNION ALL SELECT 'annual_reports', 'identical_copies', (SELECT count(*) FILTER (WHERE resolution = 'identical_copies') FROM v),
    (SELECT count(*) FROM v)
UNION ALL SELECT 'annual_reports', 'conflicts', (SELECT count(*) FILTER (WHERE resolution = 'conflict') FROM v), (SELECT count(*) FROM v)
UNION ALL SELECT 'annual_reports', 'pdf_rows', (SELECT sum(n_pdf_rows) FROM k)::BIGINT, (SELECT sum(n_element_rows) FROM k)::BIGINT
UNION ALL SELECT 'annual_reports', 'no_elements', (SELECT count(*) FILTER (WHERE link_status = 'report_without_elements') FROM k),
    (SELECT count(report_id) FROM k)
UNION ALL SELECT 'annual_reports', 'pdf_only', (SELECT count(*) FILTER (WHERE link_status = 'pdf_elements_only') FROM k),
    (SELECT count(report_id) FROM k)
UNION ALL SELECT 'annual_reports', 'orphan_ids', (SELECT count(*) FILTER (WHERE link_status = 'elements_without_report') FROM k),
    (SELECT count(*) FROM k)
UNION ALL SELECT 'join', 'unmatched', (SELECT count(*) FILTER (WHERE NOT is_matched) FROM c), (SELECT count(*) FROM c)
"""
    shares = f"""
SELECT *, row_number() OVER (ORDER BY share DESC NULLS LAST, area, rule_id) AS rank FROM (
    SELECT area, rule_id, affected, out_of, affected::DOUBLE / nullif(out_of, 0) AS share FROM ({ledger})
)
"""
    privacy = """
SELECT _source, _snapshot_id, count(*) AS rows_total,
    count(*) FILTER (WHERE taxpayer_type IS NOT NULL AND taxpayer_type NOT IN ('Self-employed person', 'Non-resident')) AS rows_kept,
    count(*) FILTER (WHERE NOT (taxpayer_type IS NOT NULL AND taxpayer_type NOT IN ('Self-employed person', 'Non-resident')))
        AS rows_dropped
FROM tax_release_rows GROUP BY ALL
UNION ALL
SELECT _source, _snapshot_id, count(*),
    count(*) FILTER (WHERE ettevotja_oiguslik_vorm IS DISTINCT FROM 'Füüsilisest isikust ettevõtja'),
    count(*) FILTER (WHERE ettevotja_oiguslik_vorm = 'Füüsilisest isikust ettevõtja')
FROM register_rows GROUP BY ALL
"""
    return {
        "not_null_violations": not_null,
        "accepted_values_violations": accepted,
        "relationship_violations": relationship,
        "expression_violations": expression,
        "scd2_integrity_check": scd2,
        "row_conservation_check": conservation,
        "data_quality_ledger": ledger,
        "ledger_shares": shares,
        "privacy_filter_counts": privacy,
    }


_SQL = _reference_sql()
NOT_NULL_VIOLATIONS_SQL = _SQL["not_null_violations"]
ACCEPTED_VALUES_VIOLATIONS_SQL = _SQL["accepted_values_violations"]
RELATIONSHIP_VIOLATIONS_SQL = _SQL["relationship_violations"]
EXPRESSION_VIOLATIONS_SQL = _SQL["expression_violations"]
SCD2_INTEGRITY_CHECK_SQL = _SQL["scd2_integrity_check"]
ROW_CONSERVATION_CHECK_SQL = _SQL["row_conservation_check"]
DATA_QUALITY_LEDGER_SQL = _SQL["data_quality_ledger"]
LEDGER_SHARES_SQL = _SQL["ledger_shares"]
PRIVACY_FILTER_COUNTS_SQL = _SQL["privacy_filter_counts"]
