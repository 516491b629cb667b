"""Percentile bands per group, exact or approximate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranges import in_even_ranges
from tessera.session import materialize


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per group, ``_group`` (a struct of ``by``) and ``_pb``, the exact percentiles of ``value`` (NULLs don't count).

    Distinct values are counted and cut into ranges of bounded size. The counts per range tell which
    ranges hold the wanted ranks, and only those are searched, so no task holds all values of a group.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.struct(*by).alias("_group"), F.col(value).cast("double").alias("_value")).agg(F.count("*").alias("_n"))
    counts = materialize(in_even_ranges(counts, ["_group", "_value"], "_range"))
    over = Window.partitionBy("_group").orderBy("_range")
    sums = counts.groupBy("_group", "_range").agg(F.sum("_n").alias("_held"))
    sums = sums.withColumn("_first", F.sum("_held").over(over) - F.col("_held")).withColumn("_all", F.sum("_held").over(Window.partitionBy("_group")))
    place = lambda p: (F.col("_all") - 1) * F.lit(float(p))
    ranks = F.array_distinct(F.array(*[f(place(p)) for p in probs for f in (F.floor, F.ceil)]))
    within = lambda rank, start, n: (rank >= start) & (rank < start + n)
    sums = sums.withColumn("_ranks", F.filter(ranks, lambda r: within(r, F.col("_first"), F.col("_held")))).where(F.size("_ranks") > 0)
    rows = counts.join(sums, ["_group", "_range"])
    rows = rows.withColumn("_at", F.col("_first") + F.sum("_n").over(Window.partitionBy("_group", "_range").orderBy("_value")) - F.col("_n"))
    found = rows.select("_group", "_all", "_value", F.explode(F.filter("_ranks", lambda r: within(r, F.col("_at"), F.col("_n")))).alias("_rank"))
    # Two ranks for each percentile at most.
    found = found.groupBy("_group", "_all").agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_value"))).alias("_at_rank"))

    def between(p: float) -> Column:
        low, high = F.col("_at_rank")[F.floor(place(p))], F.col("_at_rank")[F.ceil(place(p))]
        share = place(p) - F.floor(place(p))
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)

    return found.select("_group", F.array(*[between(p) for p in probs]).alias("_pb"))


def percentile_bands(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    min_n: int = 1,
    count_name: str = "n",
    count_distinct: str | None = None,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Count and percentiles of ``value`` per group; groups below ``min_n`` drop.

    Exact percentiles interpolate linearly between closest ranks. With
    ``approx_accuracy`` the percentiles come from ``percentile_approx``,
    whose rank error is at most ``n / approx_accuracy``, in a single pass. The count is
    ``count(*)``, or the distinct count of ``count_distinct`` when given.
    """
    counted = F.count_distinct(count_distinct) if count_distinct else F.count(F.lit(1))
    if approx_accuracy:
        pct = F.percentile_approx(value, list(probs), approx_accuracy)
        grouped = df.groupBy(*by).agg(counted.alias(count_name), pct.alias("_pb"))
    else:
        df = materialize(df.select(*{*by, value, *([count_distinct] if count_distinct else [])}))  # read twice
        grouped = df.groupBy(*by).agg(counted.alias(count_name)).withColumn("_group", F.struct(*by))
        grouped = grouped.join(exact_percentiles(df, by, value, probs), "_group", "left")
    cols = [F.col(c) for c in by] + [F.col(count_name)]
    cols += [F.col("_pb")[i].cast("double").alias(n) for i, n in enumerate(names)]
    return grouped.where(F.col(count_name) >= min_n).select(*cols)
