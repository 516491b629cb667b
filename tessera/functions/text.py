"""Column expressions over text: emails, URL parameters, codes, currencies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding white space in identities and keys.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and newlines (NULL stays NULL)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_email(c: Column | str) -> Column:
    """Identity key of a person: the address trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or only white space."""
    s = strip_ws(c)
    return s.isNull() | (s == F.lit(""))


def url_number(url: Column | str, name: str) -> Column:
    """Number written as ``name=<digits and dots>`` in a URL.

    NULL when the parameter is absent, empty or not a valid number
    (``0..5``), or when the URL is NULL.
    """
    pattern = name.replace(".", r"\.") + r"=([0-9.]*)"
    raw = F.regexp_extract(_col(url), pattern, 1)
    return F.nullif(raw, F.lit("")).try_cast("double")


def type_code_in(text: Column | str) -> Column:
    """First whole word of exactly four capital letters, or NULL."""
    code = F.regexp_extract(_col(text), r"\b([A-Z]{4})\b", 1)
    return F.nullif(code, F.lit(""))


def currency_code(symbol: Column | str) -> Column:
    """Shop currency symbol as a code: ``$`` becomes ``usd``, then lower case."""
    return F.lower(F.replace(_col(symbol), F.lit("$"), F.lit("usd")))


def contains_any(c: Column | str, fragments) -> Column:
    """True when the text contains any fragment; NULL text gives false."""
    c = _col(c)
    cond = F.lit(False)
    for frag in fragments:
        cond = cond | c.contains(frag)
    return F.coalesce(cond, F.lit(False))


def joined_pair(left: Column | str, right: Column | str, sep: str = " / ") -> Column:
    """``left || sep || right``; NULL when either side is NULL."""
    return F.concat(_col(left), F.lit(sep), _col(right))
