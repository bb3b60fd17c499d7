"""Region grouping used by every regional mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.columns import col_of

UNKNOWN_REGION = "Unknown"


def region_group(county: str | Column, municipality: str | Column) -> Column:
    """Five-way region group of a county and municipality, first match wins.

    NULL county is ``Unknown``; Harju with Tallinn is ``Tallinn``; the rest of
    Harju is ``Harju (excl. Tallinn)``; Tartu with Tartu linn is ``Tartu city``;
    everything else is ``Rest of Estonia``.  Comparisons use trimmed text.
    """
    c = F.trim(col_of(county))
    m = F.trim(col_of(municipality))
    return (
        F.when(col_of(county).isNull(), F.lit(UNKNOWN_REGION))
        .when((c == "Harju") & (m == "Tallinn"), F.lit("Tallinn"))
        .when(c == "Harju", F.lit("Harju (excl. Tallinn)"))
        .when((c == "Tartu") & (m == "Tartu linn"), F.lit("Tartu city"))
        .otherwise(F.lit("Rest of Estonia"))
    )
