"""Month keys and date arithmetic.

Run parameters (the reconciliation month) are resolved on the driver into
literals, so Catalyst folds them and pushes the resulting date filters into the
Parquet scan.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a ``yyyyMM`` month."""
    if len(month) != 6 or not month.isdigit():
        raise ValueError(f"month must be yyyyMM, got {month!r}")
    y, m = int(month[:4]), int(month[4:])
    if not 1 <= m <= 12:
        raise ValueError(f"month must be yyyyMM, got {month!r}")
    return dt.date(y, m, 1), dt.date(y, m, calendar.monthrange(y, m)[1])


def shift_month(month: str, n: int) -> str:
    """The month ``n`` months after ``month`` (negative for before)."""
    y, m = int(month[:4]), int(month[4:])
    idx = y * 12 + (m - 1) + n
    return f"{idx // 12:04d}{idx % 12 + 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Every month from ``first`` to ``last`` inclusive."""
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = shift_month(cur, 1)
    return out


def resolve_recon_month(month: str | None = None, as_of: dt.date | None = None,
                        today: dt.date | None = None) -> str:
    """The explicit month, else the month before ``as_of``, else the month before today."""
    if month:
        month_bounds(month)
        return month
    base = as_of or today or dt.date.today()
    return shift_month(f"{base.year:04d}{base.month:02d}", -1)


def years_before(day: dt.date, years: int) -> dt.date:
    """``day`` minus whole years (Feb 29 falls back to Feb 28)."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)


def lit_date(d: dt.date | str) -> Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def month_key(c: Column) -> Column:
    """A date's ``yyyyMM`` month key."""
    return F.date_format(c, "yyyyMM")


def is_valid_month(c: Column) -> Column:
    """Six digits forming a real ``yyyyMM`` month."""
    digits = c.rlike("^[0-9]{6}$")
    mm = F.substring(c, 5, 2).cast("int")
    return F.coalesce(digits & (mm >= 1) & (mm <= 12), F.lit(False))
