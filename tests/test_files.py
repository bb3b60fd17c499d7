"""File-level jobs against brute-force Python, and the publishing and refresh flows."""

import csv
import datetime as dt
import hashlib
import io
import os
import re
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from firmlake import jobs
from firmlake.sources import intake
from firmlake.sources.publish import latest_version, publish, published_versions, read_published


def _landed(data_dir, scale="sf0.1"):
    return pq.read_table(os.path.join(data_dir, scale, "landed_files.parquet")).to_pylist()


def _complete(f):
    n = len(f["content"])
    return f["content_length"] is None or (f["content_length"].isdigit() and int(f["content_length"]) == n)


def _brute_csv(content):
    if content[:2] == b"PK":
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            return None
        members = [i for i in z.infolist() if not i.is_dir()]
        if len(members) != 1:
            return None
        content = z.read(members[0])
    return content.decode("utf-8-sig")


def test_zip_member_check_matches_zipfile(spark, data_dir):
    want = {}
    for f in _landed(data_dir):
        c = f["content"]
        if c[:2] != b"PK":
            continue
        try:
            n = sum(1 for i in zipfile.ZipFile(io.BytesIO(c)).infolist() if not i.is_dir())
        except zipfile.BadZipFile:
            n = None
        if n != 1:
            want[f["file_id"]] = (n, "unreadable" if n is None else "no_member" if n == 0 else "several_members")
    got = {r["file_id"]: (r["n_members"], r["reason"]) for r in jobs.zip_member_check(spark, os.path.join(data_dir, "sf0.1")).collect()}
    assert got == want and want


def test_lake_conversion_counts_match_csv_module(spark, data_dir):
    want = {}
    for f in _landed(data_dir):
        if not _complete(f):
            continue
        text = _brute_csv(f["content"])
        if text is None:
            want[f["file_id"]] = ("error", None, None, None)
            continue
        delim = "," if f["source"].startswith("emta") else ";"
        rows = list(csv.DictReader(io.StringIO(text, newline=""), delimiter=delim))
        if f["source"].startswith("emta"):
            dropped = sum(1 for r in rows if (r["Type"] or None) in (None, "Self-employed person", "Non-resident"))
        elif f["source"] == "rik_basic":
            dropped = sum(1 for r in rows if r["ettevotja_oiguslik_vorm"] == "Füüsilisest isikust ettevõtja")
        else:
            dropped = 0
        want[f["file_id"]] = ("converted", len(rows), len(rows) - dropped, dropped)
    got = {
        r["file_id"]: (r["status"], r["rows_total"], r["rows_kept"], r["rows_dropped"])
        for r in jobs.lake_conversion(spark, os.path.join(data_dir, "sf0.1")).collect()
    }
    assert got == want


def test_link_discovery_matches_regex_brute_force(spark, data_dir):
    pages = pq.read_table(os.path.join(data_dir, "sf0.01", "publisher_pages.parquet")).to_pylist()
    want = set()
    for p in pages:
        links = []
        for pos, href in enumerate(re.findall(r"""<a\s[^>]*?href\s*=\s*["']([^"']+)["']""", p["html"])):
            name = href.rsplit("/", 1)[-1]
            m = re.search(r"(\d{8})", name)
            if not m:
                continue
            d = m.group(1)
            try:
                cut = dt.date(int(d[4:]), int(d[2:4]), int(d[:2]))
            except ValueError:
                continue
            if href.startswith("/"):
                url = "https://portal.opendata.example" + href
            elif "://" in href:
                url = href
            else:
                url = p["page_url"].rsplit("/", 1)[0] + "/" + href
            ym = re.match(re.escape(p["source_family"]) + r"_(\d{4})_\d{8}", name)
            year = int(ym.group(1)) if ym and p["source_family"] != "emta" else None
            links.append((pos, year, url, cut))
        if not links:
            want.add((p["page_id"], None, None, None, "missing"))
        elif p["source_family"] == "emta":
            pos, year, url, cut = min(links)
            want.add((p["page_id"], None, url, cut, "ok"))
        else:
            best = {}
            for pos, year, url, cut in links:
                if year not in best or (cut, url) > best[year]:
                    best[year] = (cut, url)
            for year, (cut, url) in best.items():
                want.add((p["page_id"], year, url, cut, "ok"))
    got = {
        (r["page_id"], r["year"], r["url"], r["cutoff_date"], r["status"])
        for r in jobs.link_discovery(spark, os.path.join(data_dir, "sf0.01")).collect()
    }
    assert got == want


def test_conversion_log_upsert_keeps_one_row_per_snapshot(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    merged = jobs.conversion_log_upsert(spark, root)
    keys = Counter((r["source"], r["snapshot_id"]) for r in merged.collect())
    assert keys and max(keys.values()) == 1
    counts = {r["file_id"]: r for r in jobs.lake_conversion(spark, root).collect()}
    ids = {(r["source"], r["sha256"]): r["snapshot_id"] for r in jobs.snapshot_intake(spark, root).collect() if r["snapshot_id"]}
    want = set()
    for f in _landed(data_dir):
        if _complete(f) and counts[f["file_id"]]["status"] == "converted":
            c, sha = counts[f["file_id"]], hashlib.sha256(f["content"]).hexdigest()
            want.add((f["source"], ids[f["source"], sha], sha, "2", c["rows_total"], c["rows_kept"], c["rows_dropped"]))
    assert {tuple(r)[:-1] for r in merged.where("from_update").collect()} == want


def test_file_jobs_write_their_steps_once(spark, data_dir, tmp_path):
    from firmlake.plans import build

    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")

    def held():
        tables = [t.count() for t in build._state_tables(spark, root, state)]
        lake = build.Lake(spark, f"{state}/lake")
        return [*tables, spark.read.parquet(f"{state}/downloads").count(), lake.scan(*lake.sources()).count()]

    labels = jobs.snapshot_intake(spark, root, state).collect()
    new = sum(r["result"] == "new" for r in labels)
    before = [jobs.read_table(spark, root, t).count() for t in ("snapshot_manifest", "fetch_checks", "conversion_log")]
    complete = sum(r["result"] != "incomplete" for r in labels)
    assert new and held() == [before[0] + new, before[1] + complete, before[2], new, 0]
    counts = jobs.lake_conversion(spark, root, state).collect()
    seen = []
    for force in (False, True):
        seen.append(held())
        assert jobs.lake_conversion(spark, root, state, force).count() == len(counts)
    seen.append(held())
    converted = [r for r in counts if r["status"] == "converted"]
    assert seen[0] == seen[1] == seen[2]
    assert seen[0][2] == before[2] + len(converted) and seen[0][4] == sum(r["rows_kept"] for r in converted)
    versions = len(published_versions(spark, f"{state}/conversion_log"))
    merged = jobs.conversion_log_upsert(spark, root, state)
    assert len(published_versions(spark, f"{state}/conversion_log")) == versions + 1
    assert held() == seen[0] and merged.count() == seen[0][2]


def test_publish_is_all_or_nothing(spark, tmp_path):
    base = str(tmp_path / "published")
    a = spark.range(3)
    publish(spark, {"t1": a, "t2": spark.range(5)}, base)
    first = latest_version(spark, base)
    assert read_published(spark, base, "t2").count() == 5
    # A version folder without its marker (an interrupted run) is never read.
    os.makedirs(os.path.join(base, "v999999999999999", "t1"))
    assert latest_version(spark, base) == first
    assert len(published_versions(spark, base)) == 1


def test_refresh_rerun_adds_nothing(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    state = str(tmp_path / "state")
    first = {r["step"]: r["n_rows"] for r in jobs.incremental_refresh(spark, root, state).collect()}
    second = {r["step"]: r["n_rows"] for r in jobs.incremental_refresh(spark, root, state).collect()}
    assert first["stored"] > 0
    assert second["stored"] == 0


def test_full_rebuild_stops_on_verification_problems(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    steps = jobs.full_rebuild(spark, root, str(tmp_path / "state")).collect()
    problems = jobs.snapshot_verification(spark, root).count()
    assert (problems > 0) == any(r["detail"].startswith("stopped") for r in steps)


def test_refresh_writes_kept_rows_with_lineage(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from firmlake.sources.lake import lake_scan

    root = os.path.join(data_dir, "sf0.1")
    state = str(tmp_path / "state")
    jobs.incremental_refresh(spark, root, state)
    labels = {r["file_id"]: r for r in jobs.snapshot_intake(spark, root).collect()}
    counts = {r["file_id"]: r for r in jobs.lake_conversion(spark, root).collect()}
    expected = Counter()
    for fid, lab in labels.items():
        if lab["result"] == "new" and counts[fid]["status"] == "converted":
            expected[(lab["source"], lab["snapshot_id"])] += counts[fid]["rows_kept"]
    written = Counter()
    for source in {s for s, _ in expected}:
        lake = lake_scan(spark, os.path.join(state, "lake"), source)
        assert {"_source", "_sha256", "_retrieved_at", "_cutoff_date", "_source_row"} <= set(lake.columns)
        for r in lake.groupBy("_snapshot_id").agg(F.count(F.lit(1)).alias("n")).collect():
            written[(source, r["_snapshot_id"])] += r["n"]
        # Row numbers are counted before the privacy rule, so they may skip but never repeat.
        assert lake.groupBy("_snapshot_id", "_source_row").count().where("count > 1").count() == 0
    assert written == expected
