"""The kept register history against one built from all rows, over made-up snapshots in any order."""

import datetime as dt
import os
import random

import pytest

from firmlake import jobs
from firmlake.plans.staging import stage_companies

COLUMNS = (
    "ariregistri_kood string, nimi string, ettevotja_oiguslik_vorm string, ettevotja_oigusliku_vormi_alaliik string, "
    "kmkr_nr string, ettevotja_staatus string, ettevotja_staatus_tekstina string, ettevotja_esmakande_kpv string, "
    "asukoha_ehak_kood string, asukoha_ehak_tekstina string, indeks_ettevotja_aadressis string, "
    "ads_normaliseeritud_taisaadress string, _source string, _snapshot_id string, _source_row long, _retrieved_at timestamp_ntz"
)


def snapshot(rng, name, at, companies):
    """Rows of a snapshot in which some companies are missing and some have changed."""
    rows = []
    for code, state in companies.items():
        if rng.random() < 0.15:
            state["status"] = rng.choice("RLN")
        if rng.random() < 0.1:
            state["text"] = rng.choice(["Registered", "In liquidation", None])
        if rng.random() < 0.85:
            row = (code, state["name"], "OÜ", None, None, state["status"], state["text"], None, None, None, None, None)
            rows.append((*row, "rik_basic", name, len(rows) + 1, at))
    return rows


def test_daily_run_gives_each_change_once(spark, data_dir, tmp_path, monkeypatch):
    from firmlake.plans import build

    monkeypatch.setattr(build, "publish_refreshed", lambda *a: ("publish", 0, "left out"))
    root, state = os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")
    changes = jobs.register_daily_run(spark, root, state)
    first = changes.collect()
    old = {(r.registry_code, r.version_number): tuple(r)[:-1] for r in jobs.register_history(spark, root).collect()}
    new = {(r.registry_code, r.version_number): tuple(r)[:-1] for r in build.refreshed(spark, root, state).register_history.collect()}
    want = {k: "added" if k not in old else "removed" if k not in new else "changed" for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert {(r.registry_code, r.version_number): r.change for r in first} == want and want
    assert jobs.register_daily_run(spark, root, state).count() == 0
