"""Complete publisher files: from intake to the marts."""

import csv
import datetime as dt
import io
import os

import pyarrow.parquet as pq
import pytest

from firmlake import jobs
from firmlake.plans import build
from firmlake.plans.warehouse import Warehouse
from firmlake.sources.lake import Lake
from firmlake.sources.publish import latest_version, publish, read_published


def _panel(df):
    return sorted(map(str, df.collect()))


def test_refresh_adds_converted_tax_rows_and_repeats_itself(spark, data_dir, tmp_path):
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    first = _panel(jobs.release_file_refresh(spark, root, state))
    assert first != _panel(jobs.sector_region_quarter(spark, root))
    files = pq.read_table(os.path.join(root, "release_files.parquet")).to_pylist()
    csv.field_size_limit(1 << 30)
    want = set()
    for f in files:
        if f["source"].startswith("emta"):
            for i, r in enumerate(csv.DictReader(io.StringIO(f["content"].decode("utf-8-sig"), newline="")), start=1):
                if r["Type"] not in ("", "Self-employed person", "Non-resident"):
                    want.add((r["Registry code"], r["Year"], r["Turnover II qtr"] or None, r["Data date"], i))
    tax = build.converted_tables(spark, state)["tax_release_rows"]
    got = tax.select("registry_code", "tax_year", "turnover_q2", "data_date", "_source_row").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert "Remarks" in tax.columns
    assert build.take_in(spark, build.release_files(spark, root), root, state)[1:] == (0, 0)
    assert _panel(jobs.release_file_refresh(spark, root, state)) == first


def test_forced_run_replaces_lake_rows(spark, data_dir, tmp_path):
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    build.take_in(spark, build.release_files(spark, root), root, state, version="1")
    reader = Lake(spark, f"{state}/lake").scan("rik_basic")
    before = sorted(map(tuple, reader.collect()), key=str)
    results = []
    for _ in range(2):
        rows = build.forced_reconversion(spark, root, state).collect()
        assert rows and all(r.rows_total == r.rows_kept + r.rows_dropped and r.lake_rows == r.rows_kept for r in rows)
        assert {r.converter_version for r in rows} == {"2"}
        results.append(sorted(map(tuple, rows)))
    assert results[0] == results[1]
    # A reader that started before still sees all that it saw.
    assert sorted(map(tuple, reader.collect()), key=str) == before
    assert build.convert_pending(spark, root, state) == 0


def test_damaged_stored_file_is_named_and_mended_by_a_new_copy(spark, data_dir, tmp_path):
    # Made-up files: one stays whole, one loses a byte in the store, one is a broken archive.
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    bodies = {"rik_elements_2023": b"a;b\n1;2\n", "rik_elements_2024": b"a;b\n3;4\n", "rik_elements_2025": b"PK broken"}
    landed = spark.createDataFrame(
        [(i, s, f"http://e.org/{s}_01012027.csv", dt.datetime(2027, 1, 2), None, None, b) for i, (s, b) in enumerate(bodies.items())],
        "file_id long, source string, url string, retrieved_at timestamp_ntz, last_modified string, content_length string, content binary",
    )
    build.store_files(spark, landed, root, state)
    folder = f"{state}/downloads/source=rik_elements_2024"
    stored = spark.read.parquet(folder).collect()
    bad = spark.createDataFrame([(bytes(r.content[:-1]), r.sha256) for r in stored], "content binary, sha256 string")
    bad.write.mode("overwrite").partitionBy("sha256").parquet(folder)

    def found():
        rows = build.stored_file_recovery(spark, root, state).collect()
        return {r.source: (r.status, r.rows_total, r.rows_kept, r.lake_rows) for r in rows}

    first = {
        "rik_elements_2023": ("converted", 1, 1, 1),
        "rik_elements_2024": ("damaged", None, None, 0),
        "rik_elements_2025": ("error", None, None, 0),
    }
    assert found() == first == found()
    build.take_in(spark, landed, root, state)
    assert found() == first | {"rik_elements_2024": ("converted", 1, 1, 1)}


def test_any_violation_blocks_every_scheduled_run(spark, data_dir, tmp_path, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    failing = [("mart", "company_dimension", "unique", "registry_code", 1, False)]
    report = spark.createDataFrame(
        failing, "layer string, table_name string, check_name string, column_name string, n_violations long, passes boolean"
    )
    monkeypatch.setattr(build.quality, "contract_checks", lambda w: [report])
    monkeypatch.setattr(build, "take_in", lambda *a, **b: (0, 0, 0))
    monkeypatch.setattr(build, "convert_pending", lambda *a, **b: 0)
    monkeypatch.setattr(build.intake, "verify_files", lambda *a: spark.createDataFrame([], "problem string"))

    def one_table(w, catalog, base):
        new = build.Publication(spark, base)
        new.write("activity_sections", w.sections)
        return new

    monkeypatch.setattr(build, "write_marts", one_table)
    for i, run in enumerate((build.incremental_refresh, build.full_rebuild, build.release_file_refresh)):
        state = str(tmp_path / str(i))
        result = run(spark, root, state)
        assert latest_version(spark, f"{state}/published") is None
        if "detail" in result.columns:
            assert result.where("step = 'publish'").first()["detail"] == "blocked by contracts: company_dimension unique"
        else:
            assert result.count() > 0


def test_runs_take_in_chosen_sources_only(spark, data_dir, tmp_path):
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    with pytest.raises(ValueError, match="unknown source families: rik_bsic"):
        build.take_in(spark, build.release_files(spark, root), root, state, families=["rik_bsic"])
    assert not os.path.exists(state)
    build.take_in(spark, build.release_files(spark, root), root, state, families=["rik_basic", "rik_elements"], element_years=[2025])
    assert {r.source for r in build.lake_index(spark, f"{state}/lake").collect()} == {"rik_basic", "rik_elements_2025"}


def test_unchanged_lake_has_no_impact(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    for r in build.mart_changes(w, w).collect():
        assert r.n_before == r.n_after == r.n_unchanged > 0 and r.n_added == r.n_removed == r.n_changed == 0


def test_planted_duplicate_blocks_the_build(spark, data_dir, tmp_path):
    root, base = os.path.join(data_dir, "sf0.001"), str(tmp_path / "published")
    sections = Warehouse(spark, root).sections
    publish(spark, {"activity_sections": sections}, base)
    before = latest_version(spark, base)
    planted = Warehouse(spark, root, added={"activity_sections": sections.limit(1)})
    report = build.warehouse_build(planted, jobs.snapshot_catalog(spark, root), base)
    assert report.where("check_name = 'published' and not passes").count() == 1
    assert latest_version(spark, base) == before
    assert read_published(spark, base, "activity_sections", before).count() == sections.count()
