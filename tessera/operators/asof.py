"""Forward as-of join: the earliest right-side time strictly after each left row.

A join on the key followed by ``min`` over later right rows pairs every left
row with every later right row of its key, which explodes for a hot key.
Instead both sides are unioned into one time line per ``(key, bucket)``;
a descending running ``min`` over it gives the next right time inside the
bucket, and a suffix ``min`` over the (few) buckets of a key gives the next
right time in a later bucket. Nothing is paired, and no task holds more than
one key's bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def first_match_after(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    out: str,
    bucket: Callable[[Column], Column] = lambda t: F.date_trunc("month", t),
) -> DataFrame:
    """Add ``out``: the earliest ``right_ts`` with equal keys and ``> left_ts``.

    NULL keys never match. ``bucket`` must not decrease as time grows. Left
    rows keep all their columns; their time must be non-NULL.
    """
    keys = list(keys)
    t, side, b = "_af_t", "_af_side", "_af_bucket"
    lhs = left.withColumn(t, F.col(left_ts)).withColumn(side, F.lit(0))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rhs = (
        right.where(not_null & F.col(right_ts).isNotNull())
        .select(*keys, F.col(right_ts).alias(t))
        .withColumn(side, F.lit(1))
    )
    line = lhs.unionByName(rhs, allowMissingColumns=True).withColumn(b, bucket(F.col(t)))
    part = keys + [b]
    # Descending time, left rows before right rows at equal times, so a
    # right row at the same instant is not "after" the left row.
    w = Window.partitionBy(*part).orderBy(F.col(t).desc(), F.col(side).asc())
    right_time = F.when(F.col(side) == 1, F.col(t))
    line = line.withColumn("_af_local", F.min(right_time).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Read twice below (bucket minimums and the final join): compute once.
    line = materialize(line)

    stats = line.groupBy(*part).agg(F.min(right_time).alias("_af_bucket_min"))
    later = Window.partitionBy(*keys).orderBy(b).rowsBetween(1, Window.unboundedFollowing)
    stats = stats.withColumn("_af_later", F.min("_af_bucket_min").over(later)).drop("_af_bucket_min")

    matched = line.where(F.col(side) == 0).join(stats, on=part, how="left")
    return matched.withColumn(out, F.coalesce(F.col("_af_local"), F.col("_af_later"))).drop(
        t, side, b, "_af_local", "_af_later"
    )
