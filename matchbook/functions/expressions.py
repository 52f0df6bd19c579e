"""Scalar column expressions shared by the operators.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
codegen; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for a missing driving key (a carrier row with no SSN).
MISSING_KEY = "~"
# Sentinel end date used when comparing coverage ends: open-ended reads as this day.
OPEN_END_COMPARE = "9999-12-31"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, or null when the trimmed text is empty."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def normalize_key(c: str | Column, case: str = "lower") -> Column:
    """Matching key: trimmed, case-folded, null when blank."""
    t = blank_to_null(c)
    if case == "lower":
        return F.lower(t)
    if case == "upper":
        return F.upper(t)
    return t


def key_or_missing(c: str | Column) -> Column:
    """Trimmed key, or ``~`` when it is null or blank."""
    return F.coalesce(blank_to_null(c), F.lit(MISSING_KEY))


def loose_equals(a: str | Column, b: str | Column) -> Column:
    """Both null or blank: equal.  One missing: unequal.  Else trimmed, case-insensitive.

    Never null, so it can be used as a ranking flag.
    """
    return normalize_key(col(a).cast("string")).eqNullSafe(normalize_key(col(b).cast("string")))


def open_end(c: str | Column, sentinel: str = OPEN_END_COMPARE) -> Column:
    """A coverage end with null read as the sentinel day."""
    return F.coalesce(col(c), F.lit(sentinel).cast("date"))


def switch_is_off(c: str | Column) -> Column:
    """A ``Y``/``N`` switch that is null or ``N``."""
    return F.coalesce(col(c), F.lit("N")) == "N"


def percent(part: Column, total: Column, scale: int = 2) -> Column:
    """``100 * part / total`` in decimal arithmetic, rounded half away from zero.

    Null when the total is zero or null.
    """
    num = part.cast("decimal(20,0)") * F.lit(100).cast("decimal(20,0)")
    den = F.when(total == 0, F.lit(None)).otherwise(total).cast("decimal(20,0)")
    return F.round(num / den, scale)


def as_text(c: str | Column, dtype: str) -> Column:
    """A value as display text: dates ``yyyy-MM-dd``, numbers in digits, text as stored."""
    if dtype == "date":
        return F.date_format(col(c), "yyyy-MM-dd")
    if dtype.startswith("timestamp"):
        return F.date_format(col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col(c).cast("string")
