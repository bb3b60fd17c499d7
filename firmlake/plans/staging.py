"""Staging: typed, renamed projections of the raw lake tables.

Casts are strict (ANSI mode): a measure that is not an integer or a date that
does not parse fails the job instead of turning into NULL.  Privacy filters run
here, before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.functions.columns import blank_to_null, extract_or_null, parse_dmy, trimmed

# Taxpayer types removed for privacy from tax releases.
TAX_PRIVATE_TYPES = ("Self-employed person", "Non-resident")
# Register legal form of self-employed persons, removed for privacy.
REGISTER_PRIVATE_FORM = "Füüsilisest isikust ettevõtja"

TAX_MEASURES = ("state_taxes", "labour_taxes", "turnover", "employees")
QUARTERS = (1, 2, 3, 4)
LINEAGE_TAIL = ("_source", "_snapshot_id", "_source_row", "_retrieved_at")


def tax_privacy_keep() -> Column:
    """True for tax rows that may be kept: a known type that is not private."""
    return F.col("taxpayer_type").isNotNull() & ~F.col("taxpayer_type").isin(*TAX_PRIVATE_TYPES)


def register_privacy_keep() -> Column:
    """True for register rows that may be kept; a NULL legal form is kept."""
    return ~F.col("ettevotja_oiguslik_vorm").eqNullSafe(F.lit(REGISTER_PRIVATE_FORM))


def stage_taxpayer_years(raw: DataFrame) -> DataFrame:
    """One typed row per kept tax-release line (current and history files alike)."""
    kept = raw.where(tax_privacy_keep())
    measures = []
    for m in TAX_MEASURES:
        t = "int" if m == "employees" else "bigint"
        for q in QUARTERS:
            measures.append(F.col(f"{m}_q{q}").cast(t).alias(f"{m}_q{q}"))
    return kept.select(
        F.col("registry_code"),
        F.col("taxpayer_type"),
        trimmed("taxpayer_name").alias("taxpayer_name"),
        trimmed("activity").alias("activity_section_name"),
        trimmed("county").alias("county_raw"),
        # "Harju ( Tallinn )" -> county "Harju", municipality "Tallinn"
        extract_or_null("county", r"^([^(]+)\(").alias("county"),
        extract_or_null("county", r"\(\s*([^)]+?)\s*\)\s*$").alias("municipality"),
        F.col("tax_year").cast("int").alias("tax_year"),
        parse_dmy("data_date").alias("release_date"),
        *measures,
        *[F.col(c) for c in LINEAGE_TAIL],
    )


def stage_companies(raw: DataFrame) -> DataFrame:
    """One typed row per kept register line; the snapshot date is the id's date part."""
    kept = raw.where(register_privacy_keep())
    return kept.select(
        F.col("ariregistri_kood").alias("registry_code"),
        trimmed("nimi").alias("company_name"),
        F.col("ettevotja_oiguslik_vorm").alias("legal_form"),
        blank_to_null("ettevotja_oigusliku_vormi_alaliik").alias("legal_form_subtype"),
        blank_to_null("kmkr_nr").alias("vat_number"),
        F.col("ettevotja_staatus").alias("status_code"),
        F.col("ettevotja_staatus_tekstina").alias("status_name"),
        parse_dmy("ettevotja_esmakande_kpv").alias("first_entry_date"),
        blank_to_null("asukoha_ehak_kood").alias("ehak_code"),
        blank_to_null("asukoha_ehak_tekstina").alias("ehak_name"),
        # "Pirita linnaosa, Tallinn, Harju maakond" -> "Harju"
        extract_or_null("asukoha_ehak_tekstina", r"([^,]+) maakond\s*$").alias("county"),
        blank_to_null("indeks_ettevotja_aadressis").alias("postal_code"),
        blank_to_null("ads_normaliseeritud_taisaadress").alias("address"),
        F.to_date(F.substring("_snapshot_id", 1, 10), "yyyy-MM-dd").alias("snapshot_date"),
        F.col("_snapshot_id"),
        F.col("_source_row"),
        F.col("_retrieved_at"),
    )


def snapshots(raw: DataFrame) -> DataFrame:
    """Which snapshot each register line belongs to, lines that the privacy rule drops included."""
    date = F.to_date(F.substring("_snapshot_id", 1, 10), "yyyy-MM-dd")
    return raw.select(date.alias("snapshot_date"), "_snapshot_id", "_retrieved_at")


def _yes_no(c: str) -> Column:
    return F.when(F.col(c) == "Jah", F.lit(True)).when(F.col(c) == "Ei", F.lit(False))


def stage_annual_reports(raw: DataFrame) -> DataFrame:
    """Typed annual-report rows; elements are stored under the filled-report id when present."""
    return raw.select(
        F.col("report_id"),
        F.col("taidetud_aruanne_report_id").alias("filled_report_id"),
        F.coalesce("taidetud_aruanne_report_id", "report_id").alias("element_report_id"),
        F.col("registrikood").alias("registry_code"),
        F.col("oiguslik_vorm").alias("legal_form_short"),
        F.col("staatus").alias("company_status_name"),
        F.col("aruandeaasta").cast("int").alias("fiscal_year"),
        _yes_no("kas_konsolideeritud").alias("is_consolidated"),
        parse_dmy("period_start").alias("period_start"),
        parse_dmy("period_end").alias("period_end"),
        parse_dmy("esitatud_kpv").alias("submitted_date"),
        _yes_no("kas_auditeeritud").alias("is_audited"),
        F.col("valitud_aruande_kategooria").alias("size_category_selected"),
        F.col("minimaalne_kategooria").alias("size_category_minimum"),
        F.col("_snapshot_id"),
        F.col("_source_row"),
        F.col("_retrieved_at"),
    )


def stage_report_elements(raw: DataFrame) -> DataFrame:
    """Long element rows with exact decimal values; PDF rows carry a file name, not a value."""
    is_pdf = F.col("tabel") == "PDF"
    value = F.when(~is_pdf & F.col("vaartus").isNotNull(), F.col("vaartus").cast("decimal(18,2)"))
    return raw.select(
        F.col("report_id"),
        F.col("tabel").alias("table_name"),
        F.col("elemendi_label").alias("element_label"),
        F.nullif(F.col("elemendi_nimetus"), F.lit("")).alias("element_code"),
        F.col("vaartus").alias("value_text"),
        value.alias("value"),
        F.substring(F.col("_source"), -4, 4).cast("int").alias("file_fiscal_year"),
        F.col("_cutoff_date").alias("release_cutoff_date"),
        *[F.col(c) for c in LINEAGE_TAIL],
    )
