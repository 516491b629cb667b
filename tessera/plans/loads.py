"""Load jobs: merging video reports, refresh windows, guards, nested splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import date_chunks, in_window, keep_one, reconcile_ids, reject_missing_key, split_children, upsert
from tessera.operators.loading import refresh_window
from tessera.operators.nested import flatten_records
from tessera.plans.staging import STAGE_VIDEO_METADATA_CTE, WS_CHARS, with_ctes

VIDEO_KEYS = ("date", "video_id")


class EmptyFeedError(RuntimeError):
    """A daily feed returned no rows; the load stops before replacing data."""


def latest_per_video_day(batch: DataFrame) -> DataFrame:
    """One batch row per (date, video): greatest load id, then greatest row id."""
    return keep_one(batch, list(VIDEO_KEYS), [F.col("_dlt_load_id").desc(), F.col("_dlt_id").desc()])


def merge_video_daily(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of video-day rows into the stored table on (date, video)."""
    return upsert(current, latest_per_video_day(batch), VIDEO_KEYS)


def split_by_load(df: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    """(rows loaded before ``cut``, rows loaded at or after it) by load id text."""
    return df.where(F.col("_dlt_load_id") < F.lit(cut)), df.where(F.col("_dlt_load_id") >= F.lit(cut))


def video_refresh_rows(
    metrics: DataFrame,
    as_of: dt.date,
    mode: str = "incremental",
    backfill_start: dt.date | None = None,
    history_start: dt.date = dt.date(2013, 1, 1),
) -> DataFrame:
    """Video-day rows inside the refresh window, all columns as given."""
    start, end = refresh_window(as_of, mode, backfill_start, history_start)
    return metrics.where(in_window(F.col("date"), start, end))


CHANNEL_COLUMNS = (
    "date", "views", "estimated_minutes_watched", "subscribers_gained", "subscribers_lost", "subscribers_net",
    "estimated_revenue", "average_view_duration", "average_view_percentage", "likes", "comments", "shares",
)


def channel_history(days: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per day of the channel's whole history up to two days before ``as_of``, with net subscribers.

    Of a day's loads, if rows carry their load, the latest counts. Missing values stay NULL.
    """
    start, end = refresh_window(as_of, "full")
    rows = days.where(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$") & in_window(F.col("date"), start, end))
    if "_dlt_load_id" in days.columns:
        rows = keep_one(rows, ["date"], [F.col("_dlt_load_id").desc(), F.col("_dlt_id").desc()])
    return rows.withColumn("subscribers_net", F.col("subscribers_gained") - F.col("subscribers_lost")).select(*CHANNEL_COLUMNS)


def video_backfill_chunks(videos: DataFrame, end_date: dt.date, days: int = 366) -> DataFrame:
    """Per video, consecutive ranges of at most ``days`` days from publication to ``end_date``."""
    distinct = videos.select("video_id", "publish_date").where(F.col("publish_date").isNotNull()).distinct()
    return date_chunks(distinct, "video_id", "publish_date", F.lit(end_date), days)


def latest_batch(df: DataFrame) -> DataFrame:
    """Rows of the table's most recent load (greatest load id)."""
    last = df.agg(F.max("_dlt_load_id").alias("_last"))
    return df.join(last, F.col("_dlt_load_id") == F.col("_last"), "left_semi")


def feed_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """``feed, row_count, status`` per feed batch; an empty batch fails."""
    parts = []
    for name, batch in feeds.items():
        parts.append(batch.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("feed"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("row_count") == 0, F.lit("fail")).otherwise(F.lit("pass"))
    return out.select("feed", F.col("row_count").cast("long"), status.alias("status"))


def enforce_nonempty(report_rows) -> None:
    """Raise :class:`EmptyFeedError` when any feed in a collected report failed."""
    empty = [r["feed"] for r in report_rows if r["status"] == "fail"]
    if empty:
        raise EmptyFeedError(f"empty feed(s): {', '.join(empty)}; nothing was replaced")


LINE_ITEM_FIELDS = (("id", "line_id"), ("name", "name"), ("product_id", "product_id"), ("quantity", "quantity"), ("total", "total"))
ACTIVITY_FIELDS = (("action", "action"), ("timestamp", "timestamp"), ("url", "url"))


def split_order_line_items(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders without the list, line-item child table)."""
    return split_children(orders, "line_items", LINE_ITEM_FIELDS)


def split_email_activity(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(activity records without the list, action child table)."""
    parent, child = split_children(activity, "activity", ACTIVITY_FIELDS)
    return parent, child.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def flatten_payment_charges(charges: DataFrame) -> DataFrame:
    """Charges with every struct leaf as a ``__``-joined column."""
    return flatten_records(charges)


def utc_timestamps(df: DataFrame) -> DataFrame:
    """Landed wall-clock timestamps (UTC, no zone) as ``timestamp`` columns."""
    ntz = [f.name for f in df.schema.fields if f.dataType.simpleString() == "timestamp_ntz"]
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz}) if ntz else df


def split_members(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) mailing-list records by a missing email key."""
    return reject_missing_key(utc_timestamps(members), "email_address")


def reconcile_video_ids(metadata: DataFrame, playlists: DataFrame) -> DataFrame:
    """Video ids from metadata plus ids seen only in playlists, marked as extras."""
    return reconcile_ids(metadata, playlists, "video_id")


# Reference SQL (DuckDB) over the raw tables, for the default parameters of
# the jobs (as-of 2025-12-31, incremental window, backfill end 2025-12-29,
# batch load ids from 1750000000).
VIDEO_REFRESH_WINDOW_SQL = """
SELECT * FROM video_daily_metrics
WHERE TRY_CAST(date AS DATE) BETWEEN DATE '2025-12-26' AND DATE '2025-12-29'
"""

LOAD_CHANNEL_FEED_SQL = """
SELECT date, views, estimated_minutes_watched, subscribers_gained, subscribers_lost, subscribers_gained - subscribers_lost AS subscribers_net,
       estimated_revenue, average_view_duration, average_view_percentage, likes, comments, shares
FROM channel_daily_metrics WHERE TRY_CAST(date AS DATE) BETWEEN DATE '2013-01-01' AND DATE '2025-12-29'
QUALIFY row_number() OVER (PARTITION BY date ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
"""

VIDEO_BACKFILL_CHUNKS_SQL = with_ctes(
    {"stg_meta": STAGE_VIDEO_METADATA_CTE},
    """SELECT video_id, CAST(i + 1 AS INTEGER) AS chunk_index, CAST(publish_date + CAST(i * 366 AS INTEGER) AS DATE) AS chunk_start,
              least(CAST(publish_date + CAST(i * 366 + 365 AS INTEGER) AS DATE), DATE '2025-12-29') AS chunk_end
       FROM (SELECT DISTINCT video_id, publish_date FROM stg_meta
             WHERE publish_date IS NOT NULL AND publish_date <= DATE '2025-12-29') v, range(0, 200) t(i)
       WHERE publish_date + CAST(i * 366 AS INTEGER) <= DATE '2025-12-29'""",
)

FEED_NONEMPTY_GUARD_SQL = """
SELECT 'video_daily' AS feed, count(*) AS row_count, CASE WHEN count(*) = 0 THEN 'fail' ELSE 'pass' END AS status
FROM video_daily_metrics WHERE _dlt_load_id = (SELECT max(_dlt_load_id) FROM video_daily_metrics)
UNION ALL
SELECT 'video_metadata', count(*), CASE WHEN count(*) = 0 THEN 'fail' ELSE 'pass' END
FROM video_metadata WHERE _dlt_load_id = (SELECT max(_dlt_load_id) FROM video_metadata)
"""

RECONCILE_VIDEO_IDS_SQL = """
SELECT video_id, bool_and(src = 'extra') AS only_in_extra
FROM (SELECT video_id, 'primary' AS src FROM video_metadata UNION ALL SELECT video_id, 'extra' FROM video_playlists)
WHERE video_id IS NOT NULL GROUP BY video_id
"""

FLATTEN_PAYMENT_CHARGES_SQL = """
SELECT id, payment_intent, payment_method, customer.id AS customer__id, customer.email AS customer__email, amount,
       amount_captured, amount_refunded, currency, status, paid, refunded, disputed, captured, created, description,
       invoice, metadata.order_id AS metadata__order_id, metadata.vendor AS metadata__vendor,
       payment_method_details.type AS payment_method_details__type,
       payment_method_details.card.brand AS payment_method_details__card__brand,
       payment_method_details.card.country AS payment_method_details__card__country,
       payment_method_details.card.last4 AS payment_method_details__card__last4, _dlt_load_id, _dlt_id
FROM payment_charges
"""

LOAD_LIST_MEMBERS_SQL = f"""
SELECT * FROM list_members WHERE coalesce(trim(email_address, {WS_CHARS}), '') <> ''
"""

UPSERT_VIDEO_DAILY_METRICS_SQL = """
WITH stored AS (SELECT * FROM video_daily_metrics WHERE _dlt_load_id < '1750000000'),
batch AS (SELECT * FROM video_daily_metrics WHERE _dlt_load_id >= '1750000000'
          QUALIFY row_number() OVER (PARTITION BY date, video_id ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1)
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.date = s.date AND b.video_id = s.video_id)
UNION ALL SELECT * FROM batch
"""

SPLIT_ORDER_LINE_ITEMS_SQL = """
SELECT _dlt_id AS _dlt_parent_id, CAST(pos - 1 AS INTEGER) AS _dlt_list_idx, li.id AS line_id, li.name AS name,
       li.product_id AS product_id, li.quantity AS quantity, li.total AS total,
       substr(sha256(_dlt_id || '|' || CAST(pos - 1 AS VARCHAR)), 1, 32) AS _dlt_id
FROM (SELECT _dlt_id, unnest(line_items) AS li, unnest(range(1, len(line_items) + 1)) AS pos FROM shop_orders
      WHERE len(line_items) > 0)
"""

SPLIT_EMAIL_ACTIVITY_SQL = """
SELECT _dlt_id AS _dlt_parent_id, CAST(pos - 1 AS INTEGER) AS _dlt_list_idx, a.action AS action,
       a.timestamp AS timestamp, a.url AS url,
       substr(sha256(_dlt_id || '|' || CAST(pos - 1 AS VARCHAR)), 1, 32) AS _dlt_id
FROM (SELECT _dlt_id, unnest(activity) AS a, unnest(range(1, len(activity) + 1)) AS pos FROM email_activity
      WHERE len(activity) > 0)
"""
