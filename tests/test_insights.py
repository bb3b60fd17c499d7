"""Restated accounts, relocations, peer positions, leaked private codes and exact ranks, on rows the tests build."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from firmlake import jobs
from firmlake.operators.ranking import exact_quotient, rank_counts
from firmlake.plans import insights

DAY = [dt.datetime(2026, 1, d) for d in range(1, 9)]


def test_restated_figures(spark):
    schema = "report_id string, table_name string, element_code string, value decimal(18,2), _retrieved_at timestamp_ntz"
    rows = [
        ("r", "A", "kept", 1, DAY[1]), ("r", "A", "kept", 1, DAY[2]), ("r", "A", "kept", 1, DAY[3]),
        ("r", "A", "changed", 1, DAY[1]), ("r", "A", "changed", 3, DAY[2]), ("r", "A", "changed", 3, DAY[3]),
        # Gone from the second release, back in the third.
        ("r", "A", "gap", 5, DAY[1]), ("r", "A", "gap", 5, DAY[3]),
        # Two different figures in one release leave none.
        ("r", "A", None, 7, DAY[1]), ("r", "A", None, 7, DAY[2]), ("r", "B", None, 8, DAY[2]), ("r", "A", None, None, DAY[3]),
        ("r", "PDF", "file", None, DAY[4]),
        ("once", "A", "x", 1, DAY[1]),
        ("unknown", "A", "x", 1, DAY[1]), ("unknown", "A", "y", 2, DAY[5]),
    ]
    elements = spark.createDataFrame([(a, b, c, None if v is None else Decimal(v), t) for a, b, c, v, t in rows], schema)
    reports = spark.createDataFrame(
        [("r", "old", 2024, DAY[1], "s", 1), ("r", "10000001", 2025, DAY[2], "s", 1)],
        "element_report_id string, registry_code string, fiscal_year int, _retrieved_at timestamp_ntz, _snapshot_id string, _source_row bigint",
    )
    out = insights.report_restatements(elements, reports)
    assert dict(out.dtypes)["delta"] == "decimal(19,2)"
    got = {(r.element_report_id, r.element_code, r.previous_retrieved_at, r.retrieved_at, r.change, r.previous_value, r.value, r.delta, r.registry_code, r.fiscal_year) for r in out.collect()}
    company = ("10000001", 2025)
    assert got == {
        ("r", "changed", DAY[1], DAY[2], "changed", 1, 3, 2, *company),
        ("r", "gap", DAY[1], DAY[2], "removed", 5, None, None, *company),
        ("r", "gap", DAY[2], DAY[3], "added", None, 5, None, *company),
        ("r", None, DAY[1], DAY[2], "changed", 7, None, None, *company),
        ("unknown", "x", DAY[1], DAY[5], "removed", 1, None, None, None, None),
        ("unknown", "y", DAY[1], DAY[5], "added", None, 2, None, None, None),
    }


def test_relocations_skip_missing_counties(spark):
    day = [d.date() for d in DAY]
    seen = spark.createDataFrame(
        [
            ("a", day[1], "Harju"), ("a", day[2], None), ("a", day[3], "Tartu"), ("a", day[4], "Harju"),
            ("b", day[1], "Harju"), ("b", day[3], "Tartu"),
            ("c", day[1], None), ("c", day[3], "Tartu"),
            ("d", day[2], "Harju"), ("d", day[3], None), ("d", day[4], "Harju"),
        ],
        "registry_code string, snapshot_date date, county string",
    )
    quarters = spark.createDataFrame(
        [("a", day[0], 4), ("a", day[2], None), ("a", day[3], 9), ("b", day[3], 7)],
        "registry_code string, quarter_end_date date, employees int",
    )
    got = {tuple(r) for r in insights.company_relocations(seen, quarters).collect()}
    assert got == {(day[3], "Harju", "Tartu", 2, 1, 4), (day[4], "Tartu", "Harju", 1, 1, 9)}


def test_exact_quotients_order_like_fractions(spark):
    pick = random.Random(5)
    top = 10**18 - 1
    pairs = [(10, 30), (100, 300), (top, top - 1), (top - 1, top - 2), (-top, top - 1), (-1, top), (0, 5), (-100, 300), (top, 1), (-top, 1)]
    pairs += [(pick.randint(-50, 50), pick.randint(1, 20)) for _ in range(200)]
    data = [(i, Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for i, (n, d) in enumerate(pairs)]
    df = spark.createDataFrame(data, "i int, n decimal(18,2), d decimal(18,2)")
    found = {r[0]: tuple(r[1:]) for r in df.select("i", *exact_quotient("n", "d")).collect()}
    ranks = {v: k for k, v in enumerate(sorted(set(found.values())))}
    exact = {v: k for k, v in enumerate(sorted({Fraction(n, d) for n, d in pairs}))}
    assert [ranks[found[i]] for i in range(len(pairs))] == [exact[Fraction(n, d)] for n, d in pairs]


def test_ranks_across_tasks(spark):
    pick = random.Random(3)
    rows = [("big", pick.choice([7, pick.randint(0, 900)])) for _ in range(3000)] + [("small", 1), ("small", 1), ("one", 4)]
    got = {tuple(r) for r in rank_counts(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"]).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    assert got == {(g, v, sum(x < v for x in groups[g]), len(groups[g])) for g, v in set(rows)}


def test_peer_positions(spark):
    columns = ["revenue", "fte_employees", "net_profit", "equity", "total_assets"]
    rows = [
        ("a", 2024, "C", True, "0.30", "0.90", "0.10", None, "5"),
        ("b", 2024, "C", True, "3", "9", "1", "1", "0"),
        ("c", 2024, "C", True, "8", "2", "-1", "1", "4"),
        ("d", 2024, "C", True, None, None, None, None, None),
        ("e", 2024, "?", True, "1", "1", "1", "1", "1"),
        ("f", 2024, "C", False, "1", "1", "1", "1", "1"),
        ("g", 2025, "C", True, "1", "0", "1", "-1", "1"),
    ]
    data = [(*r[:4], *[None if v is None else Decimal(v) for v in r[4:]]) for r in rows]
    types = ", ".join(f"{c} decimal(18,2)" for c in columns)
    df = spark.createDataFrame(data, f"registry_code string, fiscal_year int, section_code string, has_elements boolean, {types}")
    got = {r.registry_code: r.asDict() for r in insights.company_peer_positions(df).collect()}
    assert set(got) == {"a", "b", "c", "d", "g"}

    def shown(name):
        return {c: (r[f"{name}_position"], r[f"{name}_n_peers"]) for c, r in got.items()}

    assert shown("revenue_per_fte") == {"a": (0.0, 3), "b": (0.0, 3), "c": (1.0, 3), "d": (None, 3), "g": (None, 0)}
    assert shown("net_margin") == {"a": (0.5, 3), "b": (0.5, 3), "c": (0.0, 3), "d": (None, 3), "g": (None, 1)}
    assert shown("equity_ratio") == {"a": (None, 1), "b": (None, 1), "c": (None, 1), "d": (None, 1), "g": (None, 1)}
    assert got["c"]["equity_ratio"] == 0.25 and got["g"]["equity_ratio"] == -1.0


def test_private_codes_in_kept_rows(spark):
    # Made-up codes and types.
    tax = spark.createDataFrame(
        [
            ("1", "Company", "tax", "t1"), ("1", "Company", "tax", "t2"), ("1", "Company", "tax", "t2"), ("1", "Non-resident", "tax", "t3"),
            ("2", None, "tax", "t1"), ("3", "Company", "tax", "t1"), ("4", "Self-employed person", "tax", "t1"), (None, "Non-resident", "tax", "t1"),
        ],
        "registry_code string, taxpayer_type string, _source string, _snapshot_id string",
    )
    form = "Füüsilisest isikust ettevõtja"
    register = spark.createDataFrame(
        [("1", None, "reg", "r1"), ("2", form, "reg", "r1"), ("3", "Osaühing", "reg", "r1"), (None, None, "reg", "r1")],
        "ariregistri_kood string, ettevotja_oiguslik_vorm string, _source string, _snapshot_id string",
    )
    reports = spark.createDataFrame([("2", "rep", "p1"), ("3", "rep", "p1")], "registrikood string, _source string, _snapshot_id string")
    got = {tuple(r) for r in insights.private_person_leaks(tax, register, reports).collect()}
    assert got == {("1", "tax", 3, 2, True, False), ("1", "reg", 1, 1, True, False), ("2", "rep", 1, 1, False, True)}


def test_whole_tables(spark, data_dir):
    for scale in ("sf0.001", "odd"):
        root = os.path.join(data_dir, scale)
        for name, key in {
            "report_restatements": ["element_report_id", "element_code", "retrieved_at"],
            "company_relocations": ["seen_date", "from_county", "to_county"],
            "company_peer_positions": ["registry_code", "fiscal_year"],
            "private_person_leaks": ["registry_code", "source"],
        }.items():
            rows = getattr(jobs, name)(spark, root).select(key).collect()
            assert max(Counter(rows).values(), default=1) == 1, name
