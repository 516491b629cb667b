"""Cutting rows into ranges of about equal size, whatever their keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_even_ranges(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Add the number of each row's range, which never falls as ``order`` grows.

    Spark samples the rows for its cuts, so a hot key is cut into as many ranges as
    its rows need. Rows that are equal in all of ``order`` share one.
    """
    return df.repartitionByRange(*order).withColumn(name, F.spark_partition_id())
