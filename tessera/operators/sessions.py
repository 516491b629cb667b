"""Gap-based sessionisation that does not put a hot key in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts every row of a key in
one task; a crawler or a shared mailbox can hold a large share of all rows.
Here rows are windowed per ``(key, bucket)`` where the bucket is a coarse
function of time (a day, say), or a range of about equally many rows. Each bucket reports its first and last time
and how many sessions start inside it; a small window over the buckets of a
key carries the previous bucket's last time and the running session count;
a join back on ``(key, bucket)`` gives every row its session number. The
windowed rows are checkpointed once because both the bucket summary and
the join read them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranges import in_even_ranges
from tessera.session import materialize

ContinueRule = Callable[[Column, Column], Column]


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    continues: ContinueRule,
    bucket: Callable[[Column], Column] | None = F.to_date,
    tiebreak: Sequence[str] = (),
    out: str = "session_number",
    total: str | None = None,
    distinct_rows: bool = False,
    totals: Sequence[Column] = (),
) -> DataFrame:
    """Number gap-separated sessions from 1 within each key.

    ``continues(prev_ts, ts)`` is true when a row joins the session of the
    row before it in ``(ts, *tiebreak)`` order. ``bucket`` maps a time to a
    value that never decreases as time grows. Without one, rows are cut into ranges
    of about equal size, for keys that may hold any number of rows in a short time;
    that takes one more shuffle. Keys and times must be
    non-NULL. With ``total``, each row also gets the key's session count.
    With ``distinct_rows``, exact repeated rows count once; they are removed
    after one shuffle by ``(key, bucket)``, which the windows then reuse.
    With ``totals``, aggregates with names, the result has one row for each session and
    bucket it touches: keys, first ``ts``, these totals and the number. So whoever only
    wants totals of sessions has few rows stored and joined.
    """
    keys = list(keys)
    b, prev, inner, run, again = "_ss_bucket", "_ss_prev", "_ss_inner", "_ss_run", "_ss_again"
    part = keys + [b]
    rows = df.withColumn(b, bucket(F.col(ts))) if bucket else in_even_ranges(df, [*keys, ts, *tiebreak], b)
    if distinct_rows:
        # Repeats follow each other in the order that the windows below need anyway. Grouping
        # would hold all rows of a task in hash tables besides.
        others = [c for c in rows.columns if c not in (*part, ts, *tiebreak)]
        in_order = [ts, *tiebreak, *others]
        row = F.struct(*in_order)
        before_it = F.lag(row).over(Window.partitionBy(*part).orderBy(*in_order))
        rows = rows.repartition(*part).withColumn(again, row.eqNullSafe(before_it)).where(~F.col(again)).drop(again)
    w = Window.partitionBy(*part).orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    rows = rows.withColumn(prev, F.lag(F.col(ts)).over(w))
    starts_here = F.col(prev).isNotNull() & ~continues(F.col(prev), F.col(ts))
    rows = rows.withColumn(inner, starts_here.cast("int"))
    rows = rows.withColumn(run, F.sum(inner).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    end = ts
    if totals:
        end = "_ss_end"
        rows = rows.groupBy(*part, run).agg(F.min(ts).alias(ts), F.max(ts).alias(end), F.sum(inner).alias(inner), *totals)
    # The windowed rows feed both the bucket summary and the final join;
    # computing them once keeps the input from being read and sorted twice.
    rows = materialize(rows)

    stats = rows.groupBy(*part).agg(
        F.min(ts).alias("_ss_first"),
        F.max(end).alias("_ss_last"),
        F.sum(inner).alias("_ss_inner_n"),
    )
    over_buckets = Window.partitionBy(*keys).orderBy(b)
    carry = F.lag("_ss_last").over(over_buckets)
    stats = stats.withColumn(
        "_ss_first_new",
        F.when(carry.isNull() | ~continues(carry, F.col("_ss_first")), 1).otherwise(0),
    )
    stats = stats.withColumn("_ss_new", F.col("_ss_first_new") + F.col("_ss_inner_n"))
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_ss_offset", F.coalesce(F.sum("_ss_new").over(before), F.lit(0)))
    carried = [*part, "_ss_offset", "_ss_first_new"]
    if total:
        stats = stats.withColumn(total, F.sum("_ss_new").over(Window.partitionBy(*keys)).cast("int"))
        carried.append(total)
    out_rows = rows.join(stats.select(*carried), on=part, how="inner")
    number = F.col("_ss_offset") + F.col("_ss_first_new") + F.col(run)
    return out_rows.withColumn(out, number.cast("int")).drop(b, prev, inner, run, "_ss_end", "_ss_offset", "_ss_first_new")
