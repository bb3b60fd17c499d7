"""Streaming jobs against the batch jobs, with split and reordered input and a restart."""

import os
import random
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from firmlake import jobs
from firmlake.streaming import jobs as streaming
from tests.helpers import rows_of

SCALE = "sf0.01"


def _split(src_root, dst_root, table, key, order):
    """Copy ``table`` as a folder with one file per ``key`` value; files arrive in ``order``."""
    t = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    values = sorted(set(t.column(key).to_pylist()), key=lambda v: (v is None, v))
    values = order(values)
    out = os.path.join(dst_root, f"{table}.parquet")
    os.makedirs(out, exist_ok=True)
    for i, v in enumerate(values):
        part = t.filter(pc.equal(t.column(key), v))
        path = os.path.join(out, f"part-{i:05d}.parquet")
        pq.write_table(part, path)
        # The file source takes files in modification-time order.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return out


def _copy(src_root, dst_root, table):
    os.makedirs(dst_root, exist_ok=True)
    shutil.copy(os.path.join(src_root, f"{table}.parquet"), os.path.join(dst_root, f"{table}.parquet"))


def _same(got, want):
    want = want.select(*got.columns)
    a = sorted(rows_of(got), key=repr)
    b = sorted(rows_of(want), key=repr)
    assert len(a) == len(b)
    assert a == b


def _hold_back(folder, tmp_path, keep):
    """Move all but the first ``keep`` files away; return a function that brings them back."""
    later = sorted(os.listdir(folder))[keep:]
    hold = tmp_path / "hold"
    hold.mkdir(exist_ok=True)
    for f in later:
        shutil.move(os.path.join(folder, f), hold / f)

    def restore():
        for f in later:
            shutil.move(hold / f, os.path.join(folder, f))

    return restore


@pytest.fixture()
def src(data_dir):
    return os.path.join(data_dir, SCALE)


def test_latest_appearance_any_order_with_restart(spark, src, tmp_path):
    lake = str(tmp_path / "lake")
    rng = random.Random(7)
    # Snapshots arrive shuffled, so older releases come after newer ones.
    folder = _split(src, lake, "tax_release_rows", "_snapshot_id", lambda v: rng.sample(v, len(v)))
    state = str(tmp_path / "state")
    restore = _hold_back(folder, tmp_path, keep=5)
    streaming.tax_release_stream_latest(spark, lake, state=state, max_files_per_trigger=2).count()
    restore()
    got = streaming.tax_release_stream_latest(spark, lake, state=state, max_files_per_trigger=2)
    _same(got, jobs.quarters_latest(spark, src))


def test_revisions_emitted_once_across_batches_and_restart(spark, src, tmp_path):
    lake = str(tmp_path / "lake")
    folder = _split(src, lake, "tax_release_rows", "_snapshot_id", lambda v: v)
    # Order files by retrieval time, as the stream promises.
    state = str(tmp_path / "state")
    restore = _hold_back(folder, tmp_path, keep=6)
    streaming.tax_revision_stream(spark, lake, state=state, max_files_per_trigger=1, hot_threshold=20).count()
    restore()
    got = streaming.tax_revision_stream(spark, lake, state=state, max_files_per_trigger=3, hot_threshold=20)
    _same(got, jobs.tax_revisions(spark, src))


def test_element_resolution_any_order(spark, src, tmp_path):
    lake = str(tmp_path / "lake")
    rng = random.Random(3)
    _split(src, lake, "element_rows", "_snapshot_id", lambda v: rng.sample(v, len(v)))
    got = streaming.element_stream_resolution(spark, lake, state=str(tmp_path / "state"), max_files_per_trigger=1)
    _same(got, jobs.element_values(spark, src))


def test_register_history_with_late_snapshots(spark, src, tmp_path):
    lake = str(tmp_path / "lake")
    rng = random.Random(11)
    _split(src, lake, "register_rows", "_snapshot_id", lambda v: rng.sample(v, len(v)))
    got = streaming.register_stream_history(spark, lake, state=str(tmp_path / "state"), max_files_per_trigger=2)
    _same(got, jobs.register_history(spark, src))


def test_landed_intake_labels_each_file_once(spark, src, tmp_path):
    lake = str(tmp_path / "lake")
    _copy(src, lake, "snapshot_manifest")
    t = pq.read_table(os.path.join(src, "landed_files.parquet")).sort_by([("retrieved_at", "ascending"), ("file_id", "ascending")])
    folder = os.path.join(lake, "landed_files.parquet")
    os.makedirs(folder)
    for i in range(t.num_rows):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(t.slice(i, 1), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    state = str(tmp_path / "state")
    restore = _hold_back(folder, tmp_path, keep=2)
    streaming.landed_file_stream_intake(spark, lake, state=state, max_files_per_trigger=1).count()
    restore()
    got = streaming.landed_file_stream_intake(spark, lake, state=state, max_files_per_trigger=1)
    _same(got, jobs.snapshot_intake(spark, src))


def test_sector_panel_stream_equals_batch_panel(spark, src, tmp_path):
    lake = str(tmp_path / "lake")
    _split(src, lake, "tax_release_rows", "_snapshot_id", lambda v: v[::-1])
    _split(src, lake, "register_rows", "_snapshot_id", lambda v: v)
    _copy(src, lake, "activity_sections")
    got = streaming.sector_panel_stream(spark, lake, state=str(tmp_path / "state"), max_files_per_trigger=4)
    _same(got, jobs.sector_region_quarter(spark, src))


def test_streams_over_empty_tables_give_empty_results(spark, src, tmp_path):
    lake = str(tmp_path / "lake")
    for table in ("tax_release_rows", "register_rows", "element_rows", "landed_files"):
        t = pq.read_table(os.path.join(src, f"{table}.parquet")).slice(0, 0)
        os.makedirs(os.path.join(lake, f"{table}.parquet"))
        pq.write_table(t, os.path.join(lake, f"{table}.parquet", "part-00000.parquet"))
    _copy(src, lake, "snapshot_manifest")
    _copy(src, lake, "activity_sections")
    state = str(tmp_path / "state")
    assert streaming.tax_release_stream_latest(spark, lake, state=f"{state}/a").count() == 0
    assert streaming.element_stream_resolution(spark, lake, state=f"{state}/b").count() == 0
    assert streaming.register_stream_history(spark, lake, state=f"{state}/c").count() == 0
    assert streaming.landed_file_stream_intake(spark, lake, state=f"{state}/d").count() == 0
    assert streaming.sector_panel_stream(spark, lake, state=f"{state}/e").count() == 0
