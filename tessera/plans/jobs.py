"""Runnable jobs: each takes a session and the folder of raw tables.

These are the entry points a scheduler calls. Jobs that produce a mart or a
load write it to the table store (a new version under the shared folder)
and return the written table; read-only reports return their DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import DEFAULT_RULES
from tessera.plans import build, export, freshness, loads, quality
from tessera.plans.models import Models
from tessera.sources import RawTables, TableStore
from tessera.streaming import start_page_view_counts, start_video_daily_latest
from tessera.sources.dated import merge_batch, read_target

VIDEO_DAILY_COLUMNS = (
    "video_id",
    "date",
    "views",
    "watch_hours",
    "estimated_revenue",
    "subscribers_gained",
    "likes",
    "comments",
    "shares",
    "average_view_duration_seconds",
    "average_view_percentage",
)

# Load id that separates the stored video table from the newest batch when
# a merge is rehearsed on one landed table.
BATCH_LOAD_ID = "1750000000"
# Environment variable with the secret factor of masked amounts.
EXPORT_FACTOR = "TESSERA_EXPORT_FACTOR"


def _published(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    m = Models(spark, raw_dir)
    return m.publish(name, getattr(m, name)())


def _report(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return getattr(Models(spark, raw_dir), name)()


# Staging tables (kept as views in a build, returned as DataFrames here).
def stage_page_views(spark, raw_dir):
    """Page-view events with date, page URL, source and medium; the input of blog traffic."""
    return _report(spark, raw_dir, "stage_page_views")


def stage_form_submissions(spark, raw_dir):
    """Both assessment forms as one typed table, emails normalised, clarity scores parsed from the results URL."""
    return _report(spark, raw_dir, "stage_form_submissions")


def stage_email_campaigns(spark, raw_dir):
    """Sent campaigns with report figures; rates from the double-typed columns only."""
    return _report(spark, raw_dir, "stage_email_campaigns")


def stage_email_activity(spark, raw_dir):
    """One row per recipient action (open, click, bounce) from campaign activity records."""
    return _report(spark, raw_dir, "stage_email_activity")


def stage_list_members(spark, raw_dir):
    """Current list member per normalised email: the most recently changed record."""
    return _report(spark, raw_dir, "stage_list_members")


def stage_podcast_episodes(spark, raw_dir):
    """Episodes of the tracked shows with duration in minutes and a show tag."""
    return _report(spark, raw_dir, "stage_podcast_episodes")


def stage_paid_charges(spark, raw_dir):
    """Paid, not refunded card charges, flattened, amounts in currency units."""
    return _report(spark, raw_dir, "stage_paid_charges")


def stage_video_metadata(spark, raw_dir):
    """One metadata row per video: the earliest-dated record."""
    return _report(spark, raw_dir, "stage_video_metadata")


def stage_video_playlists(spark, raw_dir):
    """Playlist memberships of videos, repeats kept."""
    return _report(spark, raw_dir, "stage_video_playlists")


def stage_shop_order_lines(spark, raw_dir):
    """Completed or processing shop orders, one row per line item, orders without lines kept."""
    return _report(spark, raw_dir, "stage_shop_order_lines")


def stage_blog_posts(spark, raw_dir):
    """Published blog posts with slug, title, dates and URL."""
    return _report(spark, raw_dir, "stage_blog_posts")


def stage_video_daily(spark, raw_dir):
    """Latest load per video and day, missing metrics as zero, watch time in hours."""
    return _report(spark, raw_dir, "stage_video_daily")


# Marts written as tables.
def video_dim(spark, raw_dir):
    """Write the video dimension: content type and exercise category from playlist membership."""
    return _published(spark, raw_dir, "video_dim")


def video_daily_facts(spark, raw_dir):
    """Write per-video daily metrics with title, type and category; unknown videos kept."""
    return _published(spark, raw_dir, "video_daily_facts")


def video_calendar(spark, raw_dir):
    """Write the daily video facts without titles."""
    return _published(spark, raw_dir, "video_calendar")


def monthly_watch_hours_by_type(spark, raw_dir):
    """Write monthly watch hours per content type."""
    return _published(spark, raw_dir, "monthly_watch_hours_by_type")


def video_quarterly_performance(spark, raw_dir):
    """Write metrics per video and quarter since publication, with completeness by the as-of date."""
    return _published(spark, raw_dir, "video_quarterly_performance")


def exercise_decay_curve(spark, raw_dir):
    """Write P25/P50/P75 of cumulative watch hours per quarter across exercise videos."""
    return _published(spark, raw_dir, "exercise_decay_curve").orderBy("quarter_number")


def revenue_ledger(spark, raw_dir):
    """Write the three-source revenue ledger (charges with order lines, ad revenue, direct gateways)."""
    return _published(spark, raw_dir, "revenue_ledger")


def assessment_takers(spark, raw_dir):
    """Write every assessment submission with flags, time to first report purchase and type decoding."""
    return _published(spark, raw_dir, "assessment_takers")


def assessment_conversion(spark, raw_dir):
    """Write one row per submission cluster, attributed to a later report purchase or not."""
    return _published(spark, raw_dir, "assessment_conversion")


def customer_profile(spark, raw_dir):
    """Write one row per list member with assessment, shop and payment summaries."""
    return _published(spark, raw_dir, "customer_profile")


def campaign_dim(spark, raw_dir):
    """Write the dimension of sent campaigns with reach and rates."""
    return _published(spark, raw_dir, "campaign_dim")


def blog_post_dim(spark, raw_dir):
    """Write the dimension of published blog posts."""
    return _published(spark, raw_dir, "blog_post_dim")


def blog_post_traffic(spark, raw_dir):
    """Write page views per day, post and source/medium (slug contained in the URL)."""
    return _published(spark, raw_dir, "blog_post_traffic")


def content_calendar(spark, raw_dir):
    """Write the calendar of dated videos, blog posts and podcast episodes."""
    return _published(spark, raw_dir, "content_calendar")


# Reports and derived marts.
def personality_type_profile(spark, raw_dir):
    """Decoded cognitive functions, temperament and labels per submitted type code."""
    return _report(spark, raw_dir, "personality_type_profile")


def submission_clusters(spark, raw_dir):
    """Each person's submissions numbered into clusters split by gaps of 25 hours or more."""
    return _report(spark, raw_dir, "submission_clusters")


def assessment_funnel_summary(spark, raw_dir):
    """How many clusters convert to a report purchase, and how quickly: clusters and people per class."""
    return _report(spark, raw_dir, "assessment_funnel_summary")


def conversion_by_type_code(spark, raw_dir):
    """Conversion rate and median days to purchase of current clusters per type code."""
    return _report(spark, raw_dir, "conversion_by_type_code")


def revenue_by_transaction(spark, raw_dir):
    """The ledger at one row per transaction, so multi-line orders count once."""
    return _report(spark, raw_dir, "revenue_by_transaction")


def monthly_revenue_by_platform(spark, raw_dir):
    """Monthly revenue and transactions per platform and currency."""
    return _report(spark, raw_dir, "monthly_revenue_by_platform")


def buyers_not_on_list(spark, raw_dir):
    """Paying emails absent from the mailing list, with revenue per currency."""
    return _report(spark, raw_dir, "buyers_not_on_list")


def blog_post_traffic_exact_slug(spark, raw_dir):
    """Blog traffic where a URL path segment must equal the slug."""
    return _report(spark, raw_dir, "blog_post_traffic_exact_slug")


def blog_post_sessions(spark, raw_dir):
    """Distinct visits (visitor and analytics session) per day, blog post and source/medium."""
    return _report(spark, raw_dir, "blog_post_sessions")


def content_output_by_month(spark, raw_dir):
    """Published items per month and content type."""
    return _report(spark, raw_dir, "content_output_by_month")


def web_sessions(spark, raw_dir):
    """Visitor sessions split by 30 minutes of inactivity, with event and page-view counts."""
    return _report(spark, raw_dir, "web_sessions")


def approx_daily_visitors(spark, raw_dir):
    """Approximate distinct visitors and exact page views per day."""
    return _report(spark, raw_dir, "approx_daily_visitors")


def campaign_engagement(spark, raw_dir):
    """Per sent campaign: action counts, unique openers and clickers, click-to-open rate."""
    return _report(spark, raw_dir, "campaign_engagement")


def subscriber_engagement(spark, raw_dir):
    """Per recipient: campaigns received, opened and clicked, action counts, list membership."""
    return _report(spark, raw_dir, "subscriber_engagement")


def shop_product_sales_by_month(spark, raw_dir):
    """Units, line revenue and orders per month, product and currency."""
    return _report(spark, raw_dir, "shop_product_sales_by_month")


def campaign_click_urls(spark, raw_dir):
    """Clicks and unique clickers per campaign and clicked URL."""
    return _report(spark, raw_dir, "campaign_click_urls")


def campaign_rates_with_fallback(spark, raw_dir):
    """Sent campaigns with rates from whichever typed column they arrived in."""
    return _report(spark, raw_dir, "campaign_rates_with_fallback")


def unified_identity(spark, raw_dir):
    """One row per normalised email with the sources it appears in."""
    return _report(spark, raw_dir, "unified_identity")


def approx_decay_percentiles(spark, raw_dir):
    """Decay-curve bands from approximate percentiles, for very large video sets."""
    return _report(spark, raw_dir, "approx_decay_percentiles")


def decay_rate_fit(spark, raw_dir):
    """Per exercise video, a fitted quarterly decay rate and projected watch hours."""
    return _report(spark, raw_dir, "decay_rate_fit")


def watch_hours_forecast(spark, raw_dir):
    """Linear-trend forecast of monthly watch hours per content type."""
    return _report(spark, raw_dir, "watch_hours_forecast")


# Checks.
def orphan_video_days(spark, raw_dir):
    """Store the orphan rows and a warning status row; return the rows."""
    m = Models(spark, raw_dir)
    rows = m.publish("orphan_video_days", m.orphan_video_days())
    status = quality.check_table(spark, rows, "relationship:video_daily_facts.video_id", severity="warn")
    m.store.write(status, "orphan_video_days__status")
    return rows


def source_checks(spark, raw_dir):
    """Declared raw-table checks; failing rows of failed rules are stored."""
    raw = RawTables(spark, raw_dir)
    store = TableStore(spark)
    tables = {r.table: raw.table(r.table) for r in quality.SOURCE_RULES}

    def keep(rule, rows):
        store.write(rows, "check_failures__" + rule.rule.replace(":", "__").replace(".", "_"))

    return quality.run_checks(spark, tables, quality.SOURCE_RULES, keep, store_all=True)


def revenue_ledger_checks(spark, raw_dir):
    """Declared checks on the revenue ledger: failures and status per rule."""
    m = Models(spark, raw_dir)
    rules = quality.ledger_rules(DEFAULT_RULES.ledger_platforms)
    return quality.run_checks(spark, {"revenue_ledger": m.revenue_ledger()}, rules)


def mart_checks(spark, raw_dir):
    """Build every mart, then run all declared mart checks on the written tables."""
    m = Models(spark, raw_dir)
    built = build.build_marts(m)
    store = m.store

    def keep(rule, rows):
        store.write(rows, "check_failures__" + rule.rule.replace(":", "__").replace(".", "_"))

    return quality.run_checks(spark, built, quality.mart_rules(DEFAULT_RULES.ledger_platforms), keep)


def freshness_report(spark, raw_dir):
    """Latest load time, number of loads and state per raw table."""
    return freshness.freshness_report(spark, RawTables(spark, raw_dir))


# Masked exports.
def _factor(given: float | None) -> float:
    """The factor that masks amounts: as given, else from the environment. There is no default to divide out."""
    if given is None and EXPORT_FACTOR not in os.environ:
        raise ValueError(f"a masked export needs a factor, as an argument or in {EXPORT_FACTOR}")
    return float(os.environ[EXPORT_FACTOR]) if given is None else given


def _replace_export(m: Models, df: DataFrame, name: str) -> DataFrame:
    return m.store.publish(df, f"export/{name}")


def masked_revenue_export(spark, raw_dir, factor: float | None = None):
    """Overwrite the shared copy of the ledger with pseudonymised emails and scaled amounts."""
    m = Models(spark, raw_dir)
    return _replace_export(m, export.masked_revenue(m.revenue_ledger(), _factor(factor)), "revenue_ledger")


def masked_customer_export(spark, raw_dir, factor: float | None = None):
    """Overwrite the shared copy of the customer profile with pseudonymised emails and scaled spend."""
    m = Models(spark, raw_dir)
    return _replace_export(m, export.masked_customers(m.customer_profile(), _factor(factor)), "customer_profile")


def masked_takers_export(spark, raw_dir):
    """Overwrite the shared copy of assessment takers with pseudonymised emails."""
    m = Models(spark, raw_dir)
    return _replace_export(m, export.masked_takers(m.assessment_takers()), "assessment_takers")


def masked_export_all(spark, raw_dir, factor: float | None = None):
    """Publish the masked copy: three masked marts and six unchanged ones, with an outcome per table."""
    factor = _factor(factor)
    m = Models(spark, raw_dir)

    def write(df: DataFrame, name: str) -> int:
        return _replace_export(m, df, name).count()

    # Marts read by several exports are written once first.
    for shared in ("revenue_ledger", "video_dim", "blog_post_dim"):
        m.publish(shared, getattr(m, shared)())
    m.share("stage_video_daily")
    names = ("revenue_ledger", "customer_profile", "assessment_takers", *export.UNCHANGED_MARTS)
    marts = {name: getattr(m, name) for name in names}
    return export.export_all(spark, marts, write, factor)


# Loads.
def upsert_video_daily_metrics(spark, raw_dir, cut: str = BATCH_LOAD_ID):
    """Store the rows loaded before ``cut``, then merge the newer batch as a new version.

    The stored table is versioned per date: the merge writes only the dates
    the batch touches and commits them in the table's log.
    """
    raw = RawTables(spark, raw_dir)
    target = f"{TableStore(spark).root}/video_daily_metrics"
    stored, batch = loads.split_by_load(raw.video_daily_metrics, cut)
    merge_batch(spark, target, stored, list(loads.VIDEO_KEYS), "date", 0)
    merge_batch(spark, target, loads.latest_per_video_day(batch), list(loads.VIDEO_KEYS), "date", 1)
    return read_target(spark, target, raw.video_daily_metrics.columns, "date")


def video_refresh_window(
    spark, raw_dir, as_of: dt.date = DEFAULT_RULES.as_of, mode: str = "incremental", backfill_start=None
):
    """Video-day rows a daily refresh loads: as-of minus 5 to minus 2 days, or a backfill range."""
    raw = RawTables(spark, raw_dir)
    return loads.video_refresh_rows(raw.video_daily_metrics, as_of, mode, backfill_start, DEFAULT_RULES.history_start)


def video_backfill_chunks(spark, raw_dir, end_date: dt.date = dt.date(2025, 12, 29)):
    """Work list for a historical reload: per video, ranges of at most 366 days up to the end date."""
    return loads.video_backfill_chunks(Models(spark, raw_dir).stage_video_metadata(), end_date)


def feed_nonempty_guard(spark, raw_dir):
    """Store and return the rows per latest feed batch; an empty feed stops the job with an error."""
    raw = RawTables(spark, raw_dir)
    feeds = {
        "video_daily": loads.latest_batch(raw.video_daily_metrics),
        "video_metadata": loads.latest_batch(raw.video_metadata),
    }
    report = TableStore(spark).publish(loads.feed_counts(feeds), "feed_counts")
    loads.enforce_nonempty(report.collect())
    return report


def load_video_feeds(spark, raw_dir, as_of: dt.date = DEFAULT_RULES.as_of, mode: str = "full"):
    """Daily video load: window, guard, merge of video-day rows, replace of metadata and playlists."""
    raw = RawTables(spark, raw_dir)
    return build.load_video_feeds(spark, raw, TableStore(spark), as_of, mode)


def split_order_line_items(spark, raw_dir):
    """Write orders without their line items, and the line items as a child table."""
    store = TableStore(spark)
    parent, child = loads.split_order_line_items(RawTables(spark, raw_dir).shop_orders)
    store.write(parent, "shop_orders")
    return store.publish(child, "shop_orders__line_items")


def split_email_activity(spark, raw_dir):
    """Write activity records without their actions, and the actions as a child table."""
    store = TableStore(spark)
    parent, child = loads.split_email_activity(RawTables(spark, raw_dir).email_activity)
    store.write(parent, "email_activity")
    return store.publish(child, "email_activity__activity")


def flatten_payment_charges(spark, raw_dir):
    """Charges with every nested field as a column named by its path."""
    return loads.flatten_payment_charges(RawTables(spark, raw_dir).payment_charges)


def load_list_members(spark, raw_dir):
    """Replace the member table with kept rows; quarantine rejected ones with a count."""
    store = TableStore(spark)
    kept, rejected = loads.split_members(RawTables(spark, raw_dir).list_members)
    store.write(rejected, "list_members__rejected")
    counts = rejected.agg(F.count(F.lit(1)).alias("rejected_rows"))
    store.write(counts, "list_members__rejected_count")
    return store.publish(kept, "list_members")


def reconcile_video_ids(spark, raw_dir):
    """Video ids from metadata plus ids seen only in playlists, marked as extras."""
    raw = RawTables(spark, raw_dir)
    return loads.reconcile_video_ids(raw.video_metadata, raw.video_playlists)


def full_model_build(spark, raw_dir):
    """Build every staging view and rebuild every mart; report what was written."""
    return build.full_model_build(Models(spark, raw_dir))


def stage_channel_daily(spark, raw_dir):
    """Latest loaded channel-level metrics per day, with net subscribers."""
    return _report(spark, raw_dir, "stage_channel_daily")


def channel_daily(spark, raw_dir):
    """Write the channel-level daily metrics."""
    return _published(spark, raw_dir, "channel_daily")


# Streams, run to completion over what has landed.
def _stream_dir(store: TableStore, name: str) -> str:
    return f"{store.root}/_streams/{name}"


def stream_page_view_counts(spark, raw_dir):
    """Run the page-view counting stream over what has landed; return the counts."""
    raw = RawTables(spark, raw_dir)
    base = _stream_dir(TableStore(spark), "page_view_counts")
    folder, pattern = raw.stream_source("web_events")
    q = start_page_view_counts(spark, folder, raw.web_events.schema, f"{base}/table", f"{base}/checkpoint", file_glob=pattern)
    q.awaitTermination()
    return read_target(spark, f"{base}/table", ["date", "page_location", "views"], "date")


def stream_video_daily_latest(spark, raw_dir):
    """Run the latest-load video stream over what has landed; return the table."""
    raw = RawTables(spark, raw_dir)
    base = _stream_dir(TableStore(spark), "video_daily_latest")
    folder, pattern = raw.stream_source("video_daily_metrics")
    q = start_video_daily_latest(
        spark,
        folder,
        raw.video_daily_metrics.schema,
        f"{base}/table",
        f"{base}/checkpoint",
        file_glob=pattern,
    )
    q.awaitTermination()
    return read_target(spark, f"{base}/table", list(VIDEO_DAILY_COLUMNS), "date")
