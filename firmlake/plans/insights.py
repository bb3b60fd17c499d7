"""Company reports across tables: restated accounts, relocations, peers and leaked private codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.columns import distinct_from, ratio
from firmlake.operators.asof import asof_join
from firmlake.operators.conflicts import resolved_value
from firmlake.operators.latest import top_per_key
from firmlake.operators.ranking import exact_quotient, rank_counts
from firmlake.plans.reports import PDF
from firmlake.plans.staging import REGISTER_PRIVATE_FORM, TAX_PRIVATE_TYPES, register_privacy_keep, tax_privacy_keep
from firmlake.session import materialize, small

#: Ratios that companies are compared by: numerator and denominator among the annual figures.
PEER_RATIOS = {
    "revenue_per_fte": ("revenue", "fte_employees"),
    "net_margin": ("net_profit", "revenue"),
    "equity_ratio": ("equity", "total_assets"),
}


def report_restatements(elements: DataFrame, reports: DataFrame) -> DataFrame:
    """Figures that differ between a report's consecutive releases: ``added``, ``removed`` or ``changed``.

    Each release is first resolved to one value per element, NULL where its rows
    conflict.  Both windows then run over one report's elements, in one shuffle.
    """
    n, lo, hi = F.count(F.lit(1)), F.min("value"), F.max("value")
    resolved = elements.where(F.col("table_name") != PDF).groupBy("report_id", "element_code", "_retrieved_at")
    resolved = resolved.agg(resolved_value(n, lo, hi).alias("value"))

    releases = F.array_sort(F.collect_set("_retrieved_at").over(Window.partitionBy("report_id")))
    own = Window.partitionBy("report_id", "element_code").orderBy("_retrieved_at")
    at = F.array_position("releases", F.col("_retrieved_at")).cast("int")
    seen = resolved.withColumn("releases", releases).select(
        "report_id",
        "element_code",
        "_retrieved_at",
        "value",
        F.get("releases", at - 2).alias("before"),
        F.get("releases", at).alias("after"),
        F.lag("_retrieved_at").over(own).alias("last_seen"),
        F.lag("value").over(own).alias("last_value"),
        F.lead("_retrieved_at").over(own).alias("next_seen"),
    )
    stayed = F.col("last_seen").eqNullSafe(F.col("before"))
    nothing = F.lit(None).cast("decimal(18,2)")

    def event(change: str, previous_at: str, at: str, previous: Column, value: Column) -> Column:
        return F.struct(
            F.col(previous_at).alias("previous_retrieved_at"),
            F.col(at).alias("retrieved_at"),
            F.lit(change).alias("change"),
            previous.alias("previous_value"),
            value.alias("value"),
        )

    events = F.array(
        F.when(F.col("before").isNotNull() & ~stayed, event("added", "before", "_retrieved_at", nothing, F.col("value"))),
        F.when(
            F.col("before").isNotNull() & stayed & distinct_from("last_value", "value"),
            event("changed", "before", "_retrieved_at", F.col("last_value"), F.col("value")),
        ),
        F.when(
            F.col("after").isNotNull() & distinct_from("next_seen", "after"),
            event("removed", "_retrieved_at", "after", F.col("value"), nothing),
        ),
    )
    changes = seen.select(F.col("report_id").alias("element_report_id"), "element_code", F.inline(F.array_compact(events)))
    company = top_per_key(
        reports.select("element_report_id", "registry_code", "fiscal_year", "_retrieved_at", "_snapshot_id", "_source_row"),
        keys=["element_report_id"],
        order=["_retrieved_at", "_snapshot_id", "_source_row"],
    ).select("element_report_id", "registry_code", "fiscal_year")
    delta = (F.col("value") - F.col("previous_value")).alias("delta")
    return changes.select("*", delta).join(company, "element_report_id", "left")


def company_relocations(sightings: DataFrame, quarters: DataFrame) -> DataFrame:
    """Companies and jobs that moved between counties, by the date the new county was first seen.

    ``sightings`` without a county are skipped, so a company whose county was missing
    for a while moves only if it comes back elsewhere.  Jobs are those of the newest
    earlier quarter in ``quarters`` that tells them.
    """
    timeline = Window.partitionBy("registry_code").orderBy("snapshot_date")
    placed = sightings.where(F.col("county").isNotNull()).select(
        "registry_code",
        F.col("snapshot_date").alias("seen_date"),
        F.lag("county").over(timeline).alias("from_county"),
        F.col("county").alias("to_county"),
    )
    moves = placed.where("from_county != to_county")
    staffed = quarters.where(F.col("employees").isNotNull()).select("registry_code", "quarter_end_date", "employees")
    moves = asof_join(
        moves,
        staffed,
        by=["registry_code"],
        left_on="seen_date",
        right_on="quarter_end_date",
        right_cols=["employees"],
        strict=True,
    )
    return moves.groupBy("seen_date", "from_county", "to_county").agg(
        F.count(F.lit(1)).alias("n_companies"),
        F.count("employees").alias("n_companies_with_employee_count"),
        F.sum("employees").alias("employees"),
    )


def company_peer_positions(fundamentals: DataFrame) -> DataFrame:
    """Where each company stands in its sector and fiscal year: 0 has the lowest ratio, 1 alone the highest.

    Ratios are compared exactly, not as doubles, so equal ones always share a position.
    """
    year = ["fiscal_year", "section_code"]
    figures = sorted({c for pair in PEER_RATIOS.values() for c in pair})
    rows = fundamentals.where("has_elements and section_code != '?'").select("registry_code", *year, *figures)
    known = {name: F.col(num).isNotNull() & (F.col(den) > 0) for name, (num, den) in PEER_RATIOS.items()}
    parts = ["q0", "q1", "q2"]

    def entry(name: str, num: str, den: str) -> Column:
        values = [F.when(known[name], q).alias(p) for p, q in zip(parts, exact_quotient(num, f"nullif({den}, 0)"))]
        return F.struct(F.lit(name).alias("ratio"), F.when(known[name], ratio(num, den)).alias("value"), *values)

    # One row per company, year and ratio; written once, as it is both ranked and joined.
    long = rows.select("registry_code", *year, F.inline(F.array(*[entry(n, *pair) for n, pair in PEER_RATIOS.items()])))
    long = materialize(long)
    ranks = materialize(rank_counts(long.where("q0 is not null"), ["ratio", *year], parts))
    peers = ranks.groupBy("ratio", *year).agg(F.max("n_group").alias("n_peers"))
    placed = long.join(ranks.drop("n_group"), ["ratio", *year, *parts], "left").join(small(peers), ["ratio", *year], "left")
    position = F.try_divide(F.col("n_below").cast("double"), (F.col("n_peers") - 1).cast("double"))

    def of(name: str, value: Column) -> Column:
        return F.max(F.when(F.col("ratio") == name, value))

    columns = []
    for name in PEER_RATIOS:
        columns += [
            of(name, F.col("value")).alias(name),
            of(name, position).alias(f"{name}_position"),
            F.coalesce(of(name, F.col("n_peers")), F.lit(0)).cast("bigint").alias(f"{name}_n_peers"),
        ]
    return placed.groupBy("registry_code", *year).agg(*columns)


def private_person_leaks(tax: DataFrame, register: DataFrame, reports: DataFrame) -> DataFrame:
    """Rows that the privacy rules keep although another row marks their code as a private person's.

    Takes the raw tables.  Each is read once and reduced to one row per code, source and
    snapshot before anything is compared.
    """
    no, yes = F.lit(False), F.lit(True)
    in_tax = F.coalesce(F.col("taxpayer_type").isin(*TAX_PRIVATE_TYPES), no)
    in_register = F.col("ettevotja_oiguslik_vorm").eqNullSafe(F.lit(REGISTER_PRIVATE_FORM))

    def marked(raw: DataFrame, code: str, kept: Column, by_tax: Column, by_register: Column) -> DataFrame:
        return raw.where(F.col(code).isNotNull()).select(
            F.col(code).alias("registry_code"), F.col("_source").alias("source"), "_snapshot_id",
            kept.alias("kept"), by_tax.alias("by_tax"), by_register.alias("by_register"),
        )

    rows = marked(tax, "registry_code", tax_privacy_keep(), in_tax, no)
    rows = rows.union(marked(register, "ariregistri_kood", register_privacy_keep(), no, in_register))
    rows = rows.union(marked(reports, "registrikood", yes, no, no))
    marks = [F.bool_or("by_tax").alias("by_tax"), F.bool_or("by_register").alias("by_register")]
    per_snapshot = rows.groupBy("registry_code", "source", "_snapshot_id").agg(F.count_if("kept").alias("n"), *marks)
    per_source = per_snapshot.groupBy("registry_code", "source").agg(
        F.sum("n").alias("n_rows"), F.count_if(F.col("n") > 0).alias("n_snapshots"), *marks
    )
    # A code has one row per source here.
    code = Window.partitionBy("registry_code")
    flagged = per_source.select(
        "registry_code", "source", "n_rows", "n_snapshots",
        F.bool_or("by_tax").over(code).alias("is_private_in_tax"),
        F.bool_or("by_register").over(code).alias("is_private_in_register"),
    )
    return flagged.where("n_rows > 0 and (is_private_in_tax or is_private_in_register)")
