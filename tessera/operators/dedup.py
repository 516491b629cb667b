"""Keeping one row per key, and per-key first/latest/repeat flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row in ``order``.

    ``order`` must end with a unique column so the choice is stable. The
    ``row_number() == 1`` shape lets Catalyst insert a partial top-1 per key
    before the shuffle, so a hot key sends at most one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "_keep_one_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def occurrence_flags(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    null_key_repeats: bool = False,
    copy_key: str | None = None,
) -> DataFrame:
    """Add ``is_first``, ``is_latest`` and ``is_repeat`` flags per ``key``.

    First and latest are by ``(ts, tiebreak)``; NULL keys form one group for
    first/latest. ``is_repeat`` is true when a non-NULL key has more than one
    row (NULL keys never repeat unless ``null_key_repeats``). Computed with
    one grouped aggregate joined back on the key, so a hot key is reduced
    map-side instead of being sorted in one task as a window would be.

    With ``copy_key`` (a column that only exact copies share), only one row
    of a set of copies can be first or latest; the copies are numbered by a
    window over ``copy_key``, whose groups are as small as the copy sets.
    """
    order = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"))
    stats = df.groupBy(F.col(key).alias("_occ_key")).agg(
        F.count(F.lit(1)).alias("_occ_n"),
        F.min(order).alias("_occ_first"),
        F.max(order).alias("_occ_last"),
    )
    joined = df.join(stats, df[key].eqNullSafe(stats["_occ_key"]), "left")
    repeat = F.col("_occ_n") > 1
    if not null_key_repeats:
        repeat = repeat & F.col(key).isNotNull()
    mine = F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"))
    one_copy = F.lit(True)
    if copy_key:
        w = Window.partitionBy(copy_key, ts).orderBy(tiebreak)
        joined = joined.withColumn("_occ_copy", F.row_number().over(w))
        one_copy = F.col("_occ_copy") == 1
    return (
        joined.withColumn("is_first", (mine == F.col("_occ_first")) & one_copy)
        .withColumn("is_latest", (mine == F.col("_occ_last")) & one_copy)
        .withColumn("is_repeat", F.coalesce(repeat, F.lit(False)))
        .drop("_occ_key", "_occ_n", "_occ_first", "_occ_last", "_occ_copy")
    )
