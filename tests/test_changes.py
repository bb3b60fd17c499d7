"""The store of snapshots kept as changes."""

import datetime as dt
import os
from collections import Counter

import pytest

from firmlake import jobs
from firmlake.sources import changes

SCHEMA = "code string, name string, _source string, _snapshot_id string, _source_row bigint, _retrieved_at timestamp_ntz"
SNAPSHOTS = {
    1: [("a", "x"), ("a", "x"), ("b", None), ("c", "")],
    2: [("a", "x"), ("b", ""), ("c", "")],
    3: [("a", "x"), ("b", ""), ("c", "")],
    4: [("a", "x"), ("a", "x"), ("a", "x"), ("b", None)],
}


def _rows(spark, *days, schema=SCHEMA):
    rows = [(*r, "register", f"s{d}", i, dt.datetime(2026, 1, d)) for d in days for i, r in enumerate(SNAPSHOTS[d])]
    return spark.createDataFrame(rows, schema)


EXPECTED = {
    ("s1", None, 4, 0, 4, 0, 4),
    ("s2", "s1", 3, 2, 1, 2, 3),
    ("s3", "s2", 3, 3, 0, 0, 3),
    ("s4", "s3", 4, 1, 3, 2, 4),
}


@pytest.mark.parametrize("steps", [[(1, 2, 3, 4)], [(1,), (1, 2), (3, 4)]], ids=["at once", "in steps"])
def test_store_restores_every_snapshot(spark, tmp_path, steps):
    base = str(tmp_path)
    for days in steps:
        changes.add_snapshots(_rows(spark, *days), base)
    everything = _rows(spark, 1, 2, 3, 4)
    assert {tuple(r)[1:] for r in changes.check_store(everything, base).collect()} == EXPECTED
    for day, rows in SNAPSHOTS.items():
        restored = changes.restore(spark, base, "register", f"s{day}")
        assert Counter(tuple(r) for r in restored.collect()) == Counter(rows)
    assert changes.restore(spark, base, "register", "never").count() == 0
    # A row that stays is held once, however many snapshots repeat it.
    assert changes.stored_changes(spark, base).where("code = 'c'").count() == 2
    assert changes.add_snapshots(everything, base) == 0


def test_differences_and_late_snapshots_are_refused(spark, tmp_path):
    base = str(tmp_path)
    changes.add_snapshots(_rows(spark, 2, 3), base)
    with pytest.raises(ValueError, match="s1 is earlier"):
        changes.add_snapshots(_rows(spark, 1), base)
    altered = _rows(spark, 2, 3).replace("c", "z", "code")
    with pytest.raises(ValueError, match="not restored"):
        changes.check_store(altered, base)


def test_a_new_column_is_a_change(spark, tmp_path):
    base = str(tmp_path)
    changes.add_snapshots(_rows(spark, 2), base)
    wider = _rows(spark, 3).selectExpr("*", "if(code = 'a', 'new', null) as extra")
    changes.add_snapshots(wider, base)
    report = {r.snapshot_id: (r.n_kept, r.n_added, r.n_removed) for r in changes.check_store(wider, base).collect()}
    assert report == {"s3": (2, 1, 1)}
    assert {tuple(r) for r in changes.restore(spark, base, "register", "s3").collect()} == {("a", "x", "new"), ("b", "", None), ("c", "", None)}


def test_empty_table(spark, tmp_path):
    base, empty = str(tmp_path), _rows(spark, 1).limit(0)
    assert changes.add_snapshots(empty, base) == 0
    assert changes.check_store(empty, base).count() == 0
    assert changes.add_snapshots(_rows(spark, 1), base) == 1
    assert changes.restore(spark, base, "register", "s1").count() == 4


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_tables(spark, data_dir, scale):
    for r in jobs.snapshot_change_store(spark, os.path.join(data_dir, scale)).collect():
        assert r.n_rows == r.n_kept + r.n_added == r.n_restored
