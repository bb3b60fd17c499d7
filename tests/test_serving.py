"""Serving queries against independent DuckDB SQL."""

import os

import pytest

from firmlake import jobs
from firmlake.plans import serving
from tests.helpers import assert_same_rows

CASES = [
    ("headline_metrics", serving.HEADLINE_METRICS_SQL),
    ("available_quarters", serving.AVAILABLE_QUARTERS_SQL),
    ("growth_by_region", serving.GROWTH_BY_REGION_SQL),
    ("growth_by_sector", serving.GROWTH_BY_SECTOR_SQL),
    ("turnover_per_employee", serving.TURNOVER_PER_EMPLOYEE_SQL),
    ("region_quarter_rollup", serving.REGION_QUARTER_ROLLUP_SQL),
    ("company_search", serving.COMPANY_SEARCH_SQL),
    ("coverage_summary", serving.COVERAGE_SUMMARY_SQL),
    ("company_profile", serving.COMPANY_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, sql):
    root = os.path.join(data_dir, scale)
    assert_same_rows(getattr(jobs, name)(spark, root), root, sql)


def test_search_term_wildcards_are_literal(spark):
    from pyspark.sql import types as T

    schema = T.StructType(
        [
            T.StructField("registry_code", T.StringType()),
            T.StructField("company_name", T.StringType()),
            T.StructField("is_in_register_now", T.BooleanType()),
            T.StructField("section_code", T.StringType()),
            T.StructField("region_group", T.StringType()),
        ]
    )
    dim = spark.createDataFrame(
        [("1", "A_B OÜ", True, "F", "Tallinn"), ("2", "AxB OÜ", True, "F", "Tallinn"), ("3", None, False, None, "Unknown")],
        schema,
    )
    assert [r["registry_code"] for r in serving.company_search(dim, "a_b").collect()] == ["1"]
    assert [r["registry_code"] for r in serving.company_search(dim, "3").collect()] == ["3"]


def test_profile_of_a_chosen_company(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    code = jobs.annual_fundamentals(spark, root).where("has_elements").selectExpr("max(registry_code)").first()[0]
    got = jobs.company_profile(spark, root, code).collect()
    assert {r["registry_code"] for r in got} == {code}
    for kind, job, period in [
        ("quarter", jobs.company_quarter_facts, "cast(year_quarter as string)"),
        ("register_version", jobs.register_history, "cast(valid_from as string)"),
        ("annual_report", jobs.annual_fundamentals, "cast(fiscal_year as string)"),
    ]:
        value = {"quarter": "turnover", "annual_report": "cast(revenue as bigint)"}.get(kind, "cast(null as bigint)")
        want = job(spark, root).where(f"registry_code = '{code}'").selectExpr(period, value).collect()
        found = [(r["period"], r["value"]) for r in got if r["kind"] == kind]
        assert sorted(found) == sorted(map(tuple, want))


def test_reports_of_chosen_regions(spark):
    # Two regions and the unknown one, with made-up sums for one quarter.
    schema = (
        "tax_year int, quarter int, year_quarter int, section_code string, section_name string, region_group string, "
        "n_companies_reporting long, turnover_of_employers long, employees_of_employers long, "
        + ", ".join(f"{m} long, {m}_matched_current_yoy long, {m}_matched_previous_yoy long" for m in serving.GROWTH_METRICS)
    )
    rows = [(2025, 1, 20251, "F", "Building", r, 1, 10 * n, n, *(n, n, 1) * 3) for r, n in (("A", 2), ("B", 3), ("Unknown", 7))]
    panel = spark.createDataFrame(rows, schema)

    def totals(*regions):
        return {r["total"] for r in serving.headline_metrics(panel, *regions).collect()}

    assert (totals(), totals(["B"]), totals(["B", "Unknown"])) == ({5}, {3}, {10})
    assert {r["region_group"] for r in serving.growth_by_region(panel, ["A"]).collect()} == {"A"}
    assert {r["region_group"] for r in serving.turnover_per_employee(panel, ["A"]).collect()} == {"A"}
    assert {r["cur"] for r in serving.growth_by_sector(panel, ["A"]).collect()} == {2}
