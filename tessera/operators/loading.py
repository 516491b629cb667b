"""Loading operators: upsert, key rejection, refresh windows, backfill work lists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import is_blank


def upsert(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``batch`` into ``current``: the batch row wins on equal keys.

    Rows of ``current`` whose key is absent from the batch stay unchanged.
    ``batch`` must hold one row per key. Applying the same batch twice gives
    the same table. The anti join shuffles only the key columns of the batch.
    """
    keys = list(keys)
    untouched = current.join(batch.select(*keys).distinct(), on=keys, how="left_anti")
    return untouched.unionByName(batch.select(*current.columns))


def reject_missing_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected) by whether ``key`` is NULL or blank."""
    missing = is_blank(key)
    return df.where(~missing), df.where(missing)


def refresh_window(
    as_of: dt.date,
    mode: str = "incremental",
    backfill_start: dt.date | None = None,
    history_start: dt.date = dt.date(2013, 1, 1),
) -> tuple[dt.date, dt.date]:
    """Inclusive date range a daily refresh loads.

    End is ``as_of`` - 2 days. Start is ``backfill_start`` if given, else
    ``as_of`` - 5 days for incremental runs, else the history start.
    """
    end = as_of - dt.timedelta(days=2)
    if backfill_start is not None:
        start = backfill_start
    elif mode == "incremental":
        start = as_of - dt.timedelta(days=5)
    elif mode == "full":
        start = history_start
    else:
        raise ValueError(f"unknown refresh mode {mode!r}")
    return start, end


def in_window(date_text: Column, start: dt.date, end: dt.date) -> Column:
    """Rows whose text date lies in ``[start, end]``; unreadable dates drop.

    The texts are also compared as they are, which lets a Parquet scan skip other dates.
    """
    d = F.try_to_date(date_text, "yyyy-MM-dd")
    return date_text.between(start.isoformat(), end.isoformat()) & d.isNotNull() & d.between(F.lit(start), F.lit(end))


def date_chunks(entities: DataFrame, key: str, start: str, end: Column, days: int = 366) -> DataFrame:
    """Consecutive inclusive date ranges of at most ``days`` days per entity.

    Ranges start at the entity's ``start`` date and run to ``end``; the
    final range may be a single day. ``chunk_index`` counts from 1.
    """
    starts = F.sequence(F.col(start), end, F.expr(f"INTERVAL {days} DAYS"))
    chunks = entities.where(F.col(start).isNotNull() & (F.col(start) <= end)).select(
        F.col(key), F.posexplode(starts).alias("_i", "chunk_start")
    )
    return chunks.select(
        F.col(key),
        (F.col("_i") + 1).cast("int").alias("chunk_index"),
        F.col("chunk_start"),
        F.least(F.date_add(F.col("chunk_start"), days - 1), end).alias("chunk_end"),
    )


def reconcile_ids(primary: DataFrame, extra: DataFrame, key: str) -> DataFrame:
    """Distinct ids of both inputs, flagging those found only in ``extra``."""
    tagged = primary.select(F.col(key), F.lit(True).alias("_p")).unionByName(
        extra.select(F.col(key), F.lit(False).alias("_p"))
    )
    agg = tagged.where(F.col(key).isNotNull()).groupBy(key).agg(F.max("_p").alias("_in_primary"))
    return agg.select(F.col(key), (~F.col("_in_primary")).alias("only_in_extra"))


def union_tagged(frames: Sequence[tuple[DataFrame, object]], tag: str) -> DataFrame:
    """``UNION ALL`` of aligned frames with a constant origin label column."""
    out = None
    for frame, label in frames:
        part = frame.withColumn(tag, F.lit(label))
        out = part if out is None else out.unionByName(part)
    return out
