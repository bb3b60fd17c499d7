"""Two releases and two register days through the whole warehouse, with literal expectations.

All rows here are made up for the test: six companies with fixed formulas for
their figures, one self-employed person, one non-resident and one non-profit
per tax file.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmlake import jobs

DAY1, DAY2 = dt.datetime(2026, 4, 11, 6), dt.datetime(2026, 7, 11, 6)
RELEASES = {DAY1: "10.04.2026", DAY2: "10.07.2026"}
# code -> (activity section name, county text)
COMPANIES = {
    "10000001": ("CONSTRUCTION", "Harju ( Tallinn )"),
    "10000002": ("WHOLESALE, RETAIL AND VEHICLE REPAIR", "Tartu ( Tartu linn )"),
    "10000003": ("INFORMATION AND COMMUNICATION", "Harju ( Tallinn )"),
    "10000004": ("MANUFACTURING", "Pärnu ( Pärnu linn )"),
    "10000006": ("CONSTRUCTION", "Harju ( Tallinn )"),
    "01234567": ("ACCOMMODATION AND FOOD SERVICE", "Harju ( Rae vald )"),
}
TAX_COLUMNS = ["data_date", "registry_code", "taxpayer_name", "taxpayer_type", "county", "activity", "tax_year"] + [
    f"{m}_q{q}" for m in ("state_taxes", "labour_taxes", "turnover", "employees") for q in (1, 2, 3, 4)
]


def _base(code, year):
    return int(code[-2:]) * 10 + (year - 2022) * 3


def _tax_rows(day, source, years):
    rows = []
    for code, (activity, county) in COMPANIES.items():
        if code == "10000006" and day == DAY2:
            continue
        for year in years:
            b = _base(code, year)
            vals = {}
            for q in (1, 2, 3, 4):
                published = year < 2026 or (q == 1) or (q == 2 and day == DAY2)
                turnover = 1000 * b + 100 * q
                if code == "10000001" and year == 2026 and q == 1 and day == DAY2:
                    turnover += 555
                vals[q] = (50 * b, 30 * b, turnover, None if (code == "01234567" and q == 2) else b) if published else (None,) * 4
            row = [RELEASES[day], code, f" Firma {code} OÜ ", "Company", county, activity, str(year)]
            for m in range(4):
                row += [None if vals[q][m] is None else str(vals[q][m]) for q in (1, 2, 3, 4)]
            rows.append(row)
    first = str(years[0])
    blank = [None] * 16
    rows.append([RELEASES[day], "50000001", "Made Up", "Self-employed person", None, None, first, *blank])
    rows.append([RELEASES[day], "60000001", "Made Up Ltd", "Non-resident", None, None, first, *blank])
    rows.append([RELEASES[day], "80000001", "Made Up Selts", "Non-profit association", "Harju ( Tallinn )", None, first, *blank])
    out = []
    for i, r in enumerate(rows, start=1):
        out.append(dict(zip(TAX_COLUMNS, r)) | {"_source": source, "_snapshot_id": day.strftime("%Y-%m-%d"), "_sha256": f"{source}{day:%m}",
                                                 "_retrieved_at": day, "_cutoff_date": None, "_source_row": i})
    return out


def _register_rows(day):
    rows = []
    for code, (_, county) in COMPANIES.items():
        if code == "10000006" and day == DAY2:
            continue
        status = "L" if (code == "10000002" and day == DAY2) else "R"
        place = {"Harju ( Tallinn )": "Kesklinna linnaosa, Tallinn, Harju maakond"}.get(county, "Küla, Vald, Tartu maakond")
        rows.append(
            {"nimi": f"Firma {code} OÜ", "ariregistri_kood": code, "ettevotja_oiguslik_vorm": "Osaühing",
             "ettevotja_oigusliku_vormi_alaliik": None, "kmkr_nr": None, "ettevotja_staatus": status,
             "ettevotja_staatus_tekstina": "Registrisse kantud" if status == "R" else "Likvideerimisel",
             "ettevotja_esmakande_kpv": "01.02.2015", "asukoha_ehak_kood": "0596", "asukoha_ehak_tekstina": place,
             "indeks_ettevotja_aadressis": "10111", "ads_normaliseeritud_taisaadress": f"Tee {code}"}
        )
    rows.append({"nimi": "Made Up FIE", "ariregistri_kood": "90000001", "ettevotja_oiguslik_vorm": "Füüsilisest isikust ettevõtja",
                 "ettevotja_staatus": "R"})
    out = []
    for i, r in enumerate(rows, start=1):
        out.append(r | {"_source": "rik_basic", "_snapshot_id": day.strftime("%Y-%m-%d"), "_sha256": f"rik{day:%m}",
                        "_retrieved_at": day, "_cutoff_date": (day - dt.timedelta(days=1)).date(), "_source_row": i})
    return out


def _write(root, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(root, f"{name}.parquet"))


@pytest.fixture(scope="module")
def lake(tmp_path_factory, data_dir):
    root = str(tmp_path_factory.mktemp("e2e"))
    lineage = [("_source", pa.string()), ("_snapshot_id", pa.string()), ("_sha256", pa.string()),
               ("_retrieved_at", pa.timestamp("us")), ("_cutoff_date", pa.date32()), ("_source_row", pa.int64())]
    tax_schema = pa.schema([(c, pa.string()) for c in TAX_COLUMNS] + lineage)
    tax = []
    for day in (DAY1, DAY2):
        tax += _tax_rows(day, "emta_history", [2022, 2023, 2024])
        tax += _tax_rows(day, "emta_current", [2025, 2026])
    _write(root, "tax_release_rows", tax, tax_schema)
    reg_cols = ["nimi", "ariregistri_kood", "ettevotja_oiguslik_vorm", "ettevotja_oigusliku_vormi_alaliik", "kmkr_nr",
                "ettevotja_staatus", "ettevotja_staatus_tekstina", "ettevotja_esmakande_kpv", "ettevotja_aadress",
                "asukoht_ettevotja_aadressis", "asukoha_ehak_kood", "asukoha_ehak_tekstina", "indeks_ettevotja_aadressis",
                "ads_adr_id", "ads_ads_oid", "ads_normaliseeritud_taisaadress", "teabesysteemi_link"]
    _write(root, "register_rows", _register_rows(DAY1) + _register_rows(DAY2),
           pa.schema([(c, pa.string()) for c in reg_cols] + lineage))
    sections = pq.read_table(os.path.join(data_dir, "sf0.001", "activity_sections.parquet"))
    pq.write_table(sections, os.path.join(root, "activity_sections.parquet"))
    return root


def test_staged_and_unpivoted_counts(spark, lake):
    assert jobs.stage_taxpayer_years(spark, lake).count() == 59
    assert jobs.quarters_all_releases(spark, lake).count() == 236


def test_revision_and_fact_carry_the_corrected_turnover(spark, lake):
    revs = jobs.tax_revisions(spark, lake).where("taxpayer_type = 'Company'").collect()
    assert [(r["registry_code"], r["tax_year"], r["quarter"], r["metric"], r["previous_value"], r["value"]) for r in revs] == [
        ("10000001", 2026, 1, "turnover", 22100, 22655)
    ]
    fact = jobs.company_quarter_facts(spark, lake).where("registry_code = '10000001' AND tax_year = 2026 AND quarter = 1").first()
    assert fact["turnover"] == 22655


def test_deleted_company_keeps_its_quarters(spark, lake):
    dropped = {r["registry_code"] for r in jobs.dropped_companies(spark, lake).collect()}
    assert dropped == {"10000006"}
    kept = jobs.quarters_latest(spark, lake).where("registry_code = '10000006'")
    assert kept.count() > 0 and kept.where("is_in_latest_release").count() == 0


def test_leading_zero_company_has_null_headcount_and_region(spark, lake):
    f = jobs.company_quarter_facts(spark, lake).where("registry_code = '01234567' AND tax_year = 2025 AND quarter = 2").first()
    assert f["employees"] is None
    assert f["region_group"] == "Harju (excl. Tallinn)"


def test_register_histories(spark, lake):
    hist = jobs.register_history(spark, lake)
    h2 = [(r["status_code"], r["valid_from"], r["valid_to"], r["is_present"])
          for r in hist.where("registry_code = '10000002'").orderBy("version_number").collect()]
    assert h2 == [("R", dt.date(2026, 4, 11), dt.date(2026, 7, 11), True), ("L", dt.date(2026, 7, 11), None, True)]
    h6 = [(r["status_code"], r["valid_from"], r["valid_to"], r["is_present"])
          for r in hist.where("registry_code = '10000006'").orderBy("version_number").collect()]
    assert h6 == [("R", dt.date(2026, 4, 11), dt.date(2026, 7, 11), True), (None, dt.date(2026, 7, 11), None, False)]
    assert "90000001" not in {r["registry_code"] for r in hist.collect()}


def test_matched_headcount_growth(spark, lake):
    from pyspark.sql import functions as F

    row = (
        jobs.sector_region_quarter(spark, lake)
        .where("year_quarter = 20262")
        .agg(F.sum("employees_matched_current_yoy").alias("cur"), F.sum("employees_matched_previous_yoy").alias("prev"))
        .first()
    )
    assert (row["cur"], row["prev"]) == (148, 136)
