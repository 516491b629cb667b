"""The model graph: staging tables and marts built from one raw folder.

``Models`` memoises each DataFrame, so a mart used by several others is
one logical plan node and Spark can reuse its exchanges. ``publish`` writes
a table as a new version in the table store and returns the written data,
which also cuts the lineage for anything built on top of it.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.config import DEFAULT_RULES, Rules
from tessera.plans import assessment, audience, content, revenue, staging, video, web
from tessera.session import materialize
from tessera.sources import RawTables, TableStore


def _memo(fn):
    @functools.wraps(fn)
    def wrapper(self):
        key = fn.__name__
        if key not in self._cache:
            self._cache[key] = fn(self)
        return self._cache[key]

    return wrapper


class Models:
    """Lazily built staging tables and marts over ``raw_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        rules: Rules = DEFAULT_RULES,
        store: TableStore | None = None,
        as_of: dt.date | None = None,
    ):
        self.spark = spark
        self.raw = RawTables(spark, raw_dir)
        self.rules = rules
        self.as_of = as_of or rules.as_of
        self._store = store
        self._cache: dict[str, DataFrame] = {}

    @property
    def store(self) -> TableStore:
        if self._store is None:
            self._store = TableStore(self.spark)
        return self._store

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of table ``name``; return what was written."""
        out = self.store.publish(df, name)
        self._cache[name] = out
        return out

    def share(self, name: str) -> DataFrame:
        """Compute a staging table once (checkpointed) for the marts that follow."""
        out = materialize(getattr(self, name)())
        self._cache[name] = out
        return out

    def adopt(self, name: str, path: str) -> DataFrame:
        """Use the table written at ``path`` as ``name`` from now on."""
        out = self.spark.read.parquet(path)
        self._cache[name] = out
        return out

    # Staging
    @_memo
    def stage_page_views(self):
        return staging.stage_page_views(self.raw)

    @_memo
    def stage_form_submissions(self):
        return staging.stage_form_submissions(self.raw)

    @_memo
    def stage_email_campaigns(self):
        return staging.stage_email_campaigns(self.raw)

    @_memo
    def stage_email_activity(self):
        return staging.stage_email_activity(self.raw)

    @_memo
    def stage_list_members(self):
        return staging.stage_list_members(self.raw)

    @_memo
    def stage_podcast_episodes(self):
        return staging.stage_podcast_episodes(self.raw, self.rules)

    @_memo
    def stage_paid_charges(self):
        return staging.stage_paid_charges(self.raw)

    @_memo
    def stage_video_metadata(self):
        return staging.stage_video_metadata(self.raw)

    @_memo
    def stage_video_playlists(self):
        return staging.stage_video_playlists(self.raw)

    @_memo
    def stage_shop_order_lines(self):
        return staging.stage_shop_order_lines(self.raw)

    @_memo
    def stage_blog_posts(self):
        return staging.stage_blog_posts(self.raw)

    @_memo
    def stage_video_daily(self):
        return staging.stage_video_daily(self.raw)

    @_memo
    def stage_channel_daily(self):
        return staging.stage_channel_daily(self.raw.table("channel_daily_metrics"))

    # Marts
    @_memo
    def channel_daily(self):
        return video.channel_daily(self.stage_channel_daily())

    @_memo
    def video_dim(self):
        return video.video_dim(self.stage_video_metadata(), self.stage_video_playlists(), self.rules)

    @_memo
    def video_daily_facts(self):
        return video.video_daily_facts(self.stage_video_daily(), self.video_dim())

    @_memo
    def video_calendar(self):
        return video.video_calendar(self.stage_video_daily(), self.video_dim())

    @_memo
    def monthly_watch_hours_by_type(self):
        return video.monthly_watch_hours_by_type(self.video_daily_facts())

    @_memo
    def orphan_video_days(self):
        return video.orphan_video_days(self.video_daily_facts(), self.video_dim())

    @_memo
    def video_quarterly_performance(self):
        return video.video_quarterly_performance(self.stage_video_daily(), self.video_dim(), self.as_of, self.rules)

    @_memo
    def exercise_decay_curve(self):
        return video.exercise_decay_curve(self.video_quarterly_performance(), self.video_dim(), self.rules)

    @_memo
    def approx_decay_percentiles(self):
        return video.exercise_decay_curve(
            self.video_quarterly_performance(), self.video_dim(), self.rules, approx_accuracy=10_000
        )

    @_memo
    def decay_rate_fit(self):
        return video.decay_rate_fit(self.video_quarterly_performance(), self.video_dim(), rules=self.rules)

    @_memo
    def watch_hours_forecast(self):
        return video.watch_hours_forecast(self.monthly_watch_hours_by_type())

    @_memo
    def revenue_ledger(self):
        return revenue.revenue_ledger(
            self.stage_paid_charges(), self.stage_shop_order_lines(), self.stage_video_daily(), self.rules
        )

    @_memo
    def revenue_by_transaction(self):
        return revenue.revenue_by_transaction(self.revenue_ledger())

    @_memo
    def monthly_revenue_by_platform(self):
        return revenue.monthly_revenue_by_platform(self.revenue_by_transaction())

    @_memo
    def buyers_not_on_list(self):
        return revenue.buyers_not_on_list(self.revenue_by_transaction(), self.stage_list_members())

    @_memo
    def personality_type_profile(self):
        return assessment.personality_type_profile(self.raw.form_submissions)

    @_memo
    def assessment_takers(self):
        return assessment.assessment_takers(self.stage_form_submissions(), self.revenue_ledger(), self.rules)

    @_memo
    def clustered_submissions(self):
        return assessment.submission_clusters(self.stage_form_submissions(), self.rules)

    @_memo
    def submission_clusters(self):
        return self.clustered_submissions().select(*assessment.CLUSTER_COLUMNS)

    @_memo
    def assessment_conversion(self):
        return assessment.assessment_conversion(self.clustered_submissions(), self.revenue_ledger(), self.rules)

    @_memo
    def assessment_funnel_summary(self):
        return assessment.assessment_funnel_summary(self.assessment_conversion())

    @_memo
    def conversion_by_type_code(self):
        return assessment.conversion_by_type_code(self.assessment_conversion())

    @_memo
    def customer_profile(self):
        return audience.customer_profile(
            self.stage_list_members(),
            self.stage_form_submissions(),
            self.stage_shop_order_lines(),
            self.stage_paid_charges(),
        )

    @_memo
    def unified_identity(self):
        r = self.raw
        return audience.unified_identity(
            r.list_members.select(F.col("email_address").alias("email")),
            r.form_submissions.select(F.col("answers___65__answer").alias("email")),
            r.shop_orders.select(F.col("billing.email").alias("email")),
            r.payment_charges.select(F.col("customer.email").alias("email")),
            r.email_activity.select(F.col("email_address").alias("email")),
        )

    @_memo
    def campaign_dim(self):
        return audience.campaign_dim(self.stage_email_campaigns())

    @_memo
    def campaign_rates_with_fallback(self):
        return audience.campaign_rates_with_fallback(self.raw.email_campaigns)

    @_memo
    def subscriber_engagement(self):
        return audience.subscriber_engagement(
            self.raw.email_activity, self.stage_email_activity(), self.stage_list_members()
        )

    @_memo
    def shop_product_sales_by_month(self):
        return revenue.shop_product_sales_by_month(self.stage_shop_order_lines())

    @_memo
    def campaign_click_urls(self):
        return audience.campaign_click_urls(self.stage_email_activity())

    @_memo
    def campaign_engagement(self):
        return audience.campaign_engagement(self.stage_email_activity(), self.campaign_dim())

    @_memo
    def blog_post_dim(self):
        return content.blog_post_dim(self.stage_blog_posts())

    @_memo
    def blog_post_traffic(self):
        return content.blog_post_traffic(self.stage_page_views(), self.blog_post_dim())

    @_memo
    def blog_post_sessions(self):
        return content.blog_post_sessions(staging.page_view_visits(self.raw), self.blog_post_dim())

    @_memo
    def blog_post_traffic_exact_slug(self):
        return content.blog_post_traffic_exact_slug(self.stage_page_views(), self.blog_post_dim())

    @_memo
    def content_calendar(self):
        return content.content_calendar(self.video_dim(), self.blog_post_dim(), self.stage_podcast_episodes())

    @_memo
    def content_output_by_month(self):
        return content.content_output_by_month(self.content_calendar())

    @_memo
    def web_sessions(self):
        return web.web_sessions(self.raw.web_events)

    @_memo
    def approx_daily_visitors(self):
        return web.approx_daily_visitors(self.raw.web_events)
