"""The daily build: staging views, then every mart in dependency order."""

from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import loads
from tessera.plans.load_log import log_loads
from tessera.plans.models import Models
from tessera.sources import RawTables, TableStore
from tessera.sources.dated import merge_batch
from tessera.sources.landed import CHANNEL_REPORT_LAYOUT, decode_report_rows

STAGING_VIEWS = (
    "stage_page_views",
    "stage_form_submissions",
    "stage_email_campaigns",
    "stage_email_activity",
    "stage_list_members",
    "stage_podcast_episodes",
    "stage_paid_charges",
    "stage_video_metadata",
    "stage_video_playlists",
    "stage_shop_order_lines",
    "stage_blog_posts",
    "stage_video_daily",
    "stage_channel_daily",
)

# Marts in dependency order: each inner tuple reads only staging tables and
# marts of earlier tuples, so its marts can be written at the same time.
# Later marts read the written tables rather than recomputing them.
MART_LEVELS = (
    ("video_dim", "blog_post_dim", "campaign_dim", "revenue_ledger", "customer_profile", "channel_daily"),
    (
        "assessment_takers",
        "assessment_conversion",
        "video_daily_facts",
        "video_calendar",
        "video_quarterly_performance",
        "blog_post_traffic",
        "content_calendar",
    ),
    ("monthly_watch_hours_by_type", "exercise_decay_curve"),
)
MART_ORDER = tuple(name for level in MART_LEVELS for name in level)
PARALLEL_WRITES = 4
# Staging tables read by several marts of the build; each is computed once.
SHARED_STAGING = ("stage_video_daily",)


def register_staging_views(m: Models) -> list[str]:
    """Publish staging tables as temporary views named after each job."""
    for name in STAGING_VIEWS:
        getattr(m, name)().createOrReplaceTempView(name)
    return list(STAGING_VIEWS)


def build_marts(m: Models, parallel: int = PARALLEL_WRITES) -> dict[str, DataFrame]:
    """Write every mart level by level; return the written tables by name.

    Marts of one level are independent, so their writes are submitted as
    concurrent Spark jobs (the scheduler shares the executors between them).
    """
    register_staging_views(m)
    for name in SHARED_STAGING:
        m.share(name)
    written: dict[str, DataFrame] = {}
    for level in MART_LEVELS:
        plans = {name: getattr(m, name)() for name in level}
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            futures = {name: pool.submit(m.store.write, df, name) for name, df in plans.items()}
            paths = {name: f.result() for name, f in futures.items()}
        for name in level:
            written[name] = m.adopt(name, paths[name])
    return written


def full_model_build(m: Models, parallel: int = PARALLEL_WRITES) -> DataFrame:
    """Run the build and report each table: kind, rows and location."""
    views = register_staging_views(m)
    report = [(name, "view", None, None) for name in views]
    written = build_marts(m, parallel)
    for name in MART_ORDER:
        report.append((name, "table", written[name].count(), m.store.latest_path(name)))
    return m.spark.createDataFrame(report, "name string, kind string, rows bigint, location string")


def load_video_feeds(
    spark: SparkSession,
    raw: RawTables,
    store: TableStore,
    as_of: dt.date,
    mode: str = "incremental",
    run_tag: int | None = None,
) -> DataFrame:
    """Refresh window, empty-feed guard, merge of video-day rows, replace of channel days, metadata and playlists.

    The guard runs on the batches before anything is written, so an empty
    pull leaves the stored tables as they were.
    """
    batch = loads.video_refresh_rows(raw.video_daily_metrics, as_of, mode)
    channel = loads.channel_history(raw.table("channel_daily_metrics"), as_of)
    feeds = {"video_daily": batch, "channel_daily": channel, "video_metadata": raw.video_metadata, "video_playlists": raw.video_playlists}
    report = loads.feed_counts(feeds)
    rows = report.collect()
    loads.enforce_nonempty(rows)
    if run_tag is None:
        run_tag = int(as_of.strftime("%Y%m%d"))
    # Video-day rows: a new version of the touched dates only.
    daily_target = f"{store.root}/video_daily_metrics"
    merge_batch(spark, daily_target, loads.latest_per_video_day(batch), list(loads.VIDEO_KEYS), "date", run_tag)
    store.write(raw.video_metadata, "video_metadata")
    store.write(raw.video_playlists, "video_playlists")
    where = {"channel_daily": store.write(channel, "channel_daily_metrics"), "video_daily": daily_target}
    out = [
        (r["feed"], r["row_count"], r["status"], "merge" if r["feed"] == "video_daily" else "replace", where.get(r["feed"]) or store.latest_path(r["feed"]))
        for r in rows
    ]
    load_id = f"{time.time():.6f}"
    log_loads(store, [(r["feed"], load_id, None, None, r["row_count"]) for r in rows])
    return spark.createDataFrame(out, "feed string, row_count bigint, status string, action string, location string")


def load_channel_feed(store: TableStore, report: DataFrame, as_of: dt.date) -> DataFrame:
    """Replace the stored channel history by the days of a report (``row``: positional values), up to two days before ``as_of``.

    A report without a day in that range stops the load, and the stored table stays as it was.
    """
    days = loads.channel_history(decode_report_rows(report, CHANNEL_REPORT_LAYOUT), as_of)
    loads.enforce_nonempty(loads.feed_counts({"channel_daily": days}).collect())
    return store.publish(days, "channel_daily_metrics")
