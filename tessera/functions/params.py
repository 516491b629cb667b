"""Lookups in key/value parameter lists such as web analytics event params."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def param_value(params: Column | str, key: str, field: str = "string_value") -> Column:
    """Value of the first element whose ``key`` equals ``key`` exactly.

    NULL when no element has the key. Later duplicates of a key are ignored,
    which is what the export means by a repeated key. Written with array
    field extraction and ``array_position`` rather than a lambda, so it
    stays in generated code.
    """
    params = F.col(params) if isinstance(params, str) else params
    position = F.array_position(params["key"], F.lit(key))
    return F.get(params["value"][field], (position - 1).cast("int"))
