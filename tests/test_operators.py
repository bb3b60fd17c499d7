"""Generic operators against brute force on small rows built here, odd cases included."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from firmlake.operators.asof import asof_join
from firmlake.operators.latest import top_per_key
from firmlake.operators.sequence import exact_median, segmented_lag


def _values(seed):
    rng = random.Random(seed)
    rows = []
    for g in ["a", "b", "c"]:
        n = {"a": 301, "b": 40, "c": 1}[g]
        for _ in range(n):
            # Ties, negatives, zeros, tiny and huge magnitudes, and NULLs.
            v = rng.choice([0.0, -3.5, 2.0, 2.0, None, rng.uniform(-1e6, 1e6), rng.uniform(0, 1e-3), 1.7e10])
            rows.append((g, v))
    rows.append(("d", None))
    return rows


@pytest.mark.parametrize("threshold", [0, 5, 10_000])
def test_exact_median_matches_statistics(spark, threshold):
    rows = _values(1)
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", hot_threshold=threshold).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g and v is not None]
        if vals:
            want[g] = statistics.median(vals)
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("threshold", [1, 1_000_000])
def test_segmented_lag_matches_python(spark, threshold):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "hot", "x", "y"]), i, rng.randint(0, 3), rng.choice([None, 1, 2])) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, blk int, v int")
    # The segment must never decrease along the order: blocks of the order itself.
    seg = F.struct((F.col("t") / 50).cast("int").alias("b"))
    got = {
        (r["k"], r["t"]): (r["has_prev"], r["prev_t"], r["prev_v"])
        for r in segmented_lag(df, ["k"], ["t"], ["v"], segment=seg, hot_threshold=threshold).collect()
    }
    want = {}
    last = {}
    for k, t, _, v in sorted(rows, key=lambda r: (r[0], r[1])):
        p = last.get(k)
        want[(k, t)] = (p is not None, p[0] if p else None, p[1] if p else None)
        last[k] = (t, v)
    assert got == want


def test_top_per_key_keeps_whole_newest_row(spark):
    rows = [("a", 1, "x", 10), ("a", 2, None, None), ("b", 5, "z", 1), ("b", 5, "y", 2)]
    df = spark.createDataFrame(rows, "k string, t int, s string, tie int")
    got = {r["k"]: (r["t"], r["s"], r["n"]) for r in top_per_key(df, ["k"], ["t", "tie"], count_as="n").collect()}
    # The newest row wins whole, NULLs included.
    assert got == {"a": (2, None, 2), "b": (5, "y", 2)}


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(9)
    left = [(rng.choice(["p", "q", None]), rng.choice([None, *range(10)]), i) for i in range(60)]
    right = [(rng.choice(["p", "q", None]), rng.choice([None, *range(10)]), j) for j in range(40)]
    ldf = spark.createDataFrame(left, "k string, t int, id int")
    rdf = spark.createDataFrame(right, "k string, rt int, rid int")
    for direction in ("backward", "forward"):
        for strict in (False, True):
            got = {
                r["id"]: r["rid"]
                for r in asof_join(ldf, rdf, ["k"], "t", "rt", ["rid"], direction, strict, tiebreak=["rid"]).collect()
            }
            want = {}
            for k, t, i in left:
                cands = [
                    (rt, rid)
                    for rk, rt, rid in right
                    if k is not None and t is not None and rk == k and rt is not None
                    and (
                        (direction == "backward" and (rt < t if strict else rt <= t))
                        or (direction == "forward" and (rt > t if strict else rt >= t))
                    )
                ]
                if not cands:
                    want[i] = None
                elif direction == "backward":
                    want[i] = max(cands)[1]
                else:
                    # Earliest time; among equal times the least tie-breaker.
                    want[i] = min(cands)[1]
            assert got == want, (direction, strict)


def test_resolve_conflicts_labels(spark):
    from firmlake.operators.conflicts import resolve_conflicts

    # One value; two equal copies; a conflict; a later identical pair with a NULL.
    rows = [("r1", 100.0), ("r2", 50.0), ("r2", 50.0), ("r3", 0.0), ("r3", 9.0), ("r4", None), ("r4", 7.0), ("r4", 7.0)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: (r["resolution"], r["value"], r["n_rows"]) for r in resolve_conflicts(df, ["k"], "v").collect()}
    assert got == {
        "r1": ("single", 100.0, 1),
        "r2": ("identical_copies", 50.0, 2),
        "r3": ("conflict", None, 2),
        "r4": ("identical_copies", 7.0, 3),
    }


@pytest.mark.parametrize("seed", [4, 8])
def test_period_pairs_use_exact_offsets(spark, seed):
    from firmlake.plans.tax import period_pairs

    rng = random.Random(seed)
    rows = []
    for code in ("A", "B", "C"):
        for year in (2023, 2024, 2025):
            for q in (1, 2, 3, 4):
                # Missing quarters leave holes that must stay NULL.
                if rng.random() < 0.3:
                    continue
                rows.append((code, year, q, rng.choice([None, rng.randint(0, 50)]), rng.randint(0, 999), rng.randint(0, 99)))
    df = spark.createDataFrame(rows, "registry_code string, tax_year int, quarter int, employees int, turnover long, labour_taxes long")
    got = {
        (r["registry_code"], r["tax_year"], r["quarter"]): (
            r["employees_prev_year"], r["turnover_prev_year"], r["labour_taxes_prev_year"], r["employees_prev_quarter"]
        )
        for r in period_pairs(df).collect()
    }
    by_key = {(c, y, q): (e, t, lt) for c, y, q, e, t, lt in rows}
    want = {}
    for (c, y, q) in by_key:
        py = by_key.get((c, y - 1, q))
        pq_key = (c, y, q - 1) if q > 1 else (c, y - 1, 4)
        pqv = by_key.get(pq_key)
        want[(c, y, q)] = (py[0] if py else None, py[1] if py else None, py[2] if py else None, pqv[0] if pqv else None)
    assert got == want
