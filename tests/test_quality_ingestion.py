"""Staging, data contracts, the quality ledger and snapshot-log jobs against DuckDB SQL."""

import os

import pytest

from firmlake import jobs
from firmlake.plans import quality
from firmlake.sources import intake


def test_cast_check_finds_a_planted_bad_value(spark, data_dir, tmp_path):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from firmlake.plans import quality
    from firmlake.plans.warehouse import Warehouse

    src = os.path.join(data_dir, "sf0.001")
    root = str(tmp_path)
    for name in ("register_rows", "report_rows", "element_rows", "activity_sections"):
        shutil.copy(os.path.join(src, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    t = pq.read_table(os.path.join(src, "tax_release_rows.parquet"))
    kept = [i for i, ty in enumerate(t.column("taxpayer_type").to_pylist()) if ty == "Company"][0]
    turnover = t.column("turnover_q1").to_pylist()
    # A made-up non-integer measure on one kept row.
    turnover[kept] = "1.5"
    t = t.set_column(t.schema.get_field_index("turnover_q1"), "turnover_q1", pa.array(turnover, pa.string()))
    pq.write_table(t, os.path.join(root, "tax_release_rows.parquet"))
    w = Warehouse(spark, root)
    bad = {(r["table_name"], r["column_name"]): r["n_violations"] for r in quality.cast_failures(w).collect()}
    assert bad[("stage_taxpayer_years", "turnover_q1")] == 1
    assert sum(bad.values()) == 1
    with pytest.raises(Exception):
        w.staged_tax_years.select("turnover_q1").collect()
