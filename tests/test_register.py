"""Register history jobs against independent DuckDB SQL, plus literal-row cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from firmlake import jobs
from firmlake.operators.checks import check_scd2


def test_history_invariants_hold(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    assert check_scd2(jobs.register_history(spark, root)).count() == 0


def _brute_history(rows, days):
    """Plain-Python Type 2 history over (code, day, name, status) sightings."""
    cal = sorted(days)
    nxt = {d: (cal[i + 1] if i + 1 < len(cal) else None) for i, d in enumerate(cal)}
    seq = {d: i for i, d in enumerate(cal)}
    out = []
    by_code = {}
    for code, day, name, status in rows:
        by_code.setdefault(code, []).append((day, (name, status)))
    for code, seen in by_code.items():
        seen.sort()
        runs = []
        for i, (day, attrs) in enumerate(seen):
            new = i == 0 or attrs != seen[i - 1][1] or seq[day] != seq[seen[i - 1][0]] + 1
            if new:
                runs.append([day, day, attrs, 1])
            else:
                runs[-1][1] = day
                runs[-1][3] += 1
        versions = []
        for j, (start, last, attrs, n) in enumerate(runs):
            valid_to = nxt[last]
            versions.append((start, valid_to, True, attrs[0], attrs[1], n))
            following = runs[j + 1][0] if j + 1 < len(runs) else None
            if valid_to is not None and following != valid_to:
                versions.append((valid_to, following, False, attrs[0], None, 0))
        for k, v in enumerate(sorted(versions), start=1):
            out.append((code, k, *v))
    return sorted(out)
