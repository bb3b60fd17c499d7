"""Column expressions shared by the staging and mart layers.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL, empty or all-space text; the value unchanged otherwise."""
    c = col_of(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def trimmed(c: str | Column) -> Column:
    """Trimmed text, with empty results turned into NULL."""
    return F.nullif(F.trim(col_of(c)), F.lit(""))


def extract_or_null(c: str | Column, pattern: str, group: int = 1) -> Column:
    """Trimmed regex group, NULL when the pattern does not match or the group is blank."""
    return F.nullif(F.trim(F.regexp_extract(col_of(c), pattern, group)), F.lit(""))


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole text matches ``pattern``.

    Anchored with ``\\A`` and ``\\z`` so that a trailing line break fails, which a
    ``$`` anchor would accept.  NULL input gives NULL.
    """
    return col_of(c).rlike(r"\A(?:" + pattern + r")\z")


def parse_dmy(c: str | Column) -> Column:
    """Parse ``dd.mm.yyyy`` text to a date; invalid text fails under ANSI mode."""
    return F.to_date(col_of(c), "d.M.yyyy")


def parse_utc_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` text to a timestamp without zone."""
    return F.to_timestamp_ntz(col_of(c), F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'"))


def quarter_end(year: str | Column, quarter: str | Column) -> Column:
    """Last day of the quarter's third month."""
    return F.last_day(F.make_date(col_of(year), col_of(quarter) * 3, F.lit(1)))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def not_distinct(a: str | Column, b: str | Column) -> Column:
    """NULL-safe equality (``IS NOT DISTINCT FROM``)."""
    return col_of(a).eqNullSafe(col_of(b))


def distinct_from(a: str | Column, b: str | Column) -> Column:
    """NULL-safe inequality (``IS DISTINCT FROM``)."""
    return ~col_of(a).eqNullSafe(col_of(b))


def year_quarter_label(year: str | Column, quarter: str | Column) -> Column:
    """Display label such as ``2026 Q2``."""
    return F.concat(col_of(year).cast("string"), F.lit(" Q"), col_of(quarter).cast("string"))


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Fractional days from ``earlier`` to ``later`` (timestamps without zone)."""
    # Both sides are wall-clock UTC times without a zone; the difference does
    # not depend on the session time zone.
    micros = F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))
    return micros.cast("double") / F.lit(86_400_000_000.0)
