"""Time arithmetic: elapsed whole units and months since a start date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from start to end, truncated toward zero (may be negative)."""
    return _trunc_div(elapsed_micros(start, end), MICROS_PER_HOUR)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour days from start to end, truncated toward zero."""
    return _trunc_div(elapsed_micros(start, end), MICROS_PER_DAY)


def _trunc_div(num: Column, den: int) -> Column:
    # Integral division that truncates toward zero, as SQL does for whole units.
    return (F.abs(num) / F.lit(den)).cast("long") * F.signum(num).cast("long")


def months_since(start: Column | str, day: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``day``.

    ``add_months`` clamps to month end, so the count drops by one when the
    anniversary in the month of ``day`` falls after ``day``. Flooring
    ``months_between`` is not the same near month ends.
    """
    start, day = _col(start), _col(day)
    m = (F.year(day) - F.year(start)) * 12 + F.month(day) - F.month(start)
    return F.when(F.add_months(start, m) > day, m - 1).otherwise(m)


def quarter_since(start: Column | str, day: Column | str) -> Column:
    """1-based quarter of ``day`` counted in 3-month steps from ``start``."""
    m = months_since(start, day)
    return (F.floor(m / F.lit(3)) + 1).cast("int")


def year_month(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def year_month_sort(d: Column | str) -> Column:
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")
