"""Pseudonymisation of emails and scaling of money for shared copies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonymize_email(c: Column | str, salt: str = "") -> Column:
    """``user_`` + first 10 hex digits of MD5 + ``@example.com``; NULL stays NULL.

    Equal inputs give equal outputs, so joins on the masked column keep
    their counts. ``salt`` is prepended before hashing when given.
    """
    c = F.col(c) if isinstance(c, str) else c
    value = F.concat(F.lit(salt), c) if salt else c
    return F.concat(F.lit("user_"), F.substring(F.md5(value), 1, 10), F.lit("@example.com"))


def scale_money(c: Column | str, factor: float) -> Column:
    """``c * factor`` rounded to cents, halves to even on the double value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.rint(c.cast("double") * F.lit(float(factor)) * F.lit(100.0)) / F.lit(100.0)
