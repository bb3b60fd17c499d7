"""Tax jobs against independent DuckDB SQL, on the regular and the odd-rows tables."""

import datetime as dt
import os
from collections import Counter

import pytest

from firmlake import jobs
from firmlake.plans import tax
from firmlake.plans.warehouse import Warehouse
from tests.helpers import assert_same_rows

CASES = [
    ("quarters_all_releases", tax.QUARTERS_ALL_RELEASES_SQL),
    ("company_attributes", tax.COMPANY_ATTRIBUTES_SQL),
    ("revisions_summary", tax.REVISIONS_SUMMARY_SQL),
    ("unpublished_quarters", tax.UNPUBLISHED_QUARTERS_SQL),
    ("dropped_companies", tax.DROPPED_COMPANIES_SQL),
    ("complete_year_totals", tax.COMPLETE_YEAR_TOTALS_SQL),
    ("metric_unpivot", tax.METRIC_UNPIVOT_SQL),
    ("tax_grain_violations", tax.TAX_GRAIN_VIOLATIONS_SQL),
    ("period_pairs", tax.PERIOD_PAIRS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, sql):
    root = os.path.join(data_dir, scale)
    n = assert_same_rows(getattr(jobs, name)(spark, root), root, sql)
    assert n > 0


def test_unpivot_quadruples_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    staged = jobs.stage_taxpayer_years(spark, root).count()
    assert jobs.quarters_all_releases(spark, root).count() == 4 * staged


def plain_revisions(quarters):
    """Changes between neighbouring releases of each company quarter, in plain Python."""
    by_key = {}
    for r in quarters:
        if r.is_published:
            by_key.setdefault((r.registry_code, r.tax_year, r.quarter), []).append(r)
    for key, rows in by_key.items():
        rows.sort(key=lambda r: (r.release_date, r._retrieved_at, r._source_row, r._source, r._snapshot_id))
        for old, new in zip(rows, rows[1:]):
            for metric in ("state_taxes", "labour_taxes", "turnover", "employees"):
                if old[metric] != new[metric]:
                    yield (*key, metric, old.release_date, new.release_date, old[metric], new[metric])


@pytest.mark.parametrize("threshold", [1, 50, None])
def test_revisions_match_plain_python(spark, data_dir, threshold):
    """Also when busy codes are split into segments."""
    root = os.path.join(data_dir, "sf0.01")
    w = Warehouse(spark, root, hot_threshold=threshold) if threshold else Warehouse(spark, root)
    columns = "registry_code tax_year quarter metric previous_release_date release_date previous_value value".split()
    got = Counter(map(tuple, w.tax_revisions.select(columns).collect()))
    assert got == Counter(plain_revisions(jobs.quarters_all_releases(spark, root).collect()))


def test_newest_published_row_of_each_quarter_wins_whole(spark):
    # Made-up quarter rows: a correction with an empty value, a company that left, an unpublished quarter.
    day = [dt.date(2026, 1, 10), dt.date(2026, 4, 10)]
    rows = [
        ("a", 2025, 4, day[0], 5, True, 1),
        ("a", 2025, 4, day[1], None, True, 1),
        ("a", 2025, 4, day[1], 7, True, 0),
        ("gone", 2025, 4, day[0], 9, True, 2),
        ("a", 2026, 1, day[0], 3, False, 1),
    ]
    quarters = spark.createDataFrame(
        [(c, "Company", y, q, y * 10 + q, dt.date(y, 3 * q, 28), d, None, None, v, None, ok, v is not None, "s", str(d), n, dt.datetime(2026, 5, 1)) for c, y, q, d, v, ok, n in rows],
        "registry_code string, taxpayer_type string, tax_year int, quarter int, year_quarter int, quarter_end_date date, "
        "release_date date, state_taxes long, labour_taxes long, turnover long, employees int, is_published boolean, "
        "has_any_value boolean, _source string, _snapshot_id string, _source_row long, _retrieved_at timestamp_ntz",
    )
    columns = ["registry_code", "quarter", "turnover", "has_any_value", "value_release_date", "is_in_latest_release", "n_releases_seen"]
    assert sorted(map(tuple, tax.quarters_latest(quarters).select(columns).collect())) == [
        ("a", 4, None, False, day[1], True, 3),
        ("gone", 4, 9, True, day[0], False, 1),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_newest_rows_are_picked_before_years_are_split(spark, data_dir, scale):
    w = Warehouse(spark, os.path.join(data_dir, scale))
    want = tax.quarters_latest(w.quarters_all_releases)
    assert w.quarters_latest.columns == want.columns
    assert Counter(map(tuple, w.quarters_latest.collect())) == Counter(map(tuple, want.collect()))
    # No row is repeated per quarter before the newest one is known.
    plan = w.quarters_latest._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[: plan.index("Generate")] and "Aggregate" in plan
