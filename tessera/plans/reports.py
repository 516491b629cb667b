"""Reports on release rhythm, viewing by video length, and channel against video figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.staging import latest_video_rows, stage_channel_daily, stage_podcast_episodes, stage_video_daily, stage_video_metadata, stage_video_playlists
from tessera.plans.video import video_dim
from tessera.sources import RawTables

DURATION = "^P(?=.)(?:([0-9]+)D)?(?:T(?=.)(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?\\z"


def podcast_release_cadence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Episodes per podcast and month, with the days since the previous release.

    Gaps are taken between release days, of which a show has few however many
    episodes it has. Episodes without a full release date form a row of their own.
    """
    episodes = stage_podcast_episodes(RawTables(spark, raw_dir))
    full = F.when(F.col("release_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), F.col("release_date").try_cast("date"))
    days = episodes.groupBy("podcast", full.alias("day")).agg(F.count("*").alias("episodes"))
    before = F.lag("day").over(Window.partitionBy("podcast").orderBy(F.col("day").asc_nulls_first()))
    days = days.withColumn("gap", F.datediff("day", before))
    # Further episodes of a day have gap 0; the first of a show has none.
    gaps = F.when(F.col("day").isNotNull(), F.col("episodes") - F.when(F.col("gap").isNull(), 1).otherwise(0))
    longest = F.when(gaps > 0, F.coalesce("gap", F.lit(0)))
    return days.withColumn("gaps", gaps).groupBy("podcast", F.date_format("day", "yyyy-MM").alias("year_month")).agg(
        F.sum("episodes").alias("episodes"),
        F.expr("try_divide(sum(coalesce(gap, 0)), sum(gaps))").cast("double").alias("average_gap_days"),
        F.max(longest).alias("longest_gap_days"),
    )


def length_band(duration_iso: str = "duration_iso"):
    """Band of an ISO 8601 duration of days, hours, minutes and seconds."""
    part = lambda i: F.coalesce(F.regexp_extract(duration_iso, DURATION, i).try_cast("long"), F.lit(0))
    seconds = part(1) * 86400 + part(2) * 3600 + part(3) * 60 + part(4)
    known = F.coalesce(F.col(duration_iso).rlike(DURATION), F.lit(False))
    return F.when(~known, "unknown").when(seconds < 300, "under 5 min").when(seconds < 1200, "5 to 20 min").when(seconds < 3600, "20 to 60 min").otherwise("60 min or more")


def video_retention_by_length(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of a video that viewers watch, and watch hours, by video length and content type."""
    raw = RawTables(spark, raw_dir)
    videos = video_dim(stage_video_metadata(raw), stage_video_playlists(raw)).select("video_id", "content_type", length_band().alias("length_band"))
    views = F.coalesce("views", F.lit(0))
    watched = F.col("average_view_percentage").isNotNull()
    # One row per video before the join, so a long-running video is a single row there.
    sums = latest_video_rows(raw.video_daily_metrics).groupBy("video_id").agg(
        F.sum(F.coalesce("estimated_minutes_watched", F.lit(0)).cast("double")).alias("minutes"),
        F.sum(F.when(watched, views)).alias("views"),
        F.sum(F.when(watched, views * F.col("average_view_percentage"))).alias("weighted"),
    )
    return sums.join(videos, "video_id", "left").groupBy(F.coalesce("length_band", F.lit("unknown")).alias("length_band"), "content_type").agg(
        F.count("*").alias("videos"),
        (F.sum("minutes") / 60).alias("watch_hours"),
        F.expr("try_divide(sum(weighted), sum(views))").alias("average_view_percentage"),
    )


def reconcile_channel_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The channel's daily report beside the sum of its video reports, with the gaps between them."""
    raw = RawTables(spark, raw_dir)
    names = {"views": "views", "watch_hours": "watch_hours", "subscribers_gained": "subscribers_gained", "estimated_revenue": "revenue"}
    channel = stage_channel_daily(raw.table("channel_daily_metrics")).select("date", *[F.col(k).alias(f"channel_{v}") for k, v in names.items()])
    videos = stage_video_daily(raw).groupBy("date").agg(*[F.sum(k).alias(f"video_{v}") for k, v in names.items()])
    gap = lambda name: (F.col(f"channel_{name}") - F.col(f"video_{name}")).alias(f"{name}_gap")
    return channel.join(videos, "date", "full").select(
        "date", "channel_views", "video_views", gap("views"), "channel_watch_hours", "video_watch_hours",
        "channel_subscribers_gained", "video_subscribers_gained", gap("subscribers_gained"), "channel_revenue", "video_revenue",
    )


PODCAST_RELEASE_CADENCE_SQL = """
WITH e AS (
  SELECT CASE show_id WHEN '4kQm9ZpXw2LrT7vBn3sHcY' THEN 1 ELSE 2 END AS podcast, id, TRY_CAST(release_date AS DATE) AS day
  FROM podcast_episodes WHERE length(release_date) = 10),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY podcast ORDER BY day, id) AS gap FROM e)
SELECT strftime(day, '%Y-%m') AS year_month, count(*) AS episodes, avg(gap) AS average_gap_days, max(gap) AS longest_gap_days
FROM g GROUP BY podcast, year_month
"""

RECONCILE_CHANNEL_TOTALS_SQL = """
WITH c AS (
  SELECT CAST(date AS DATE) AS date, coalesce(views, 0) AS v, coalesce(estimated_minutes_watched, 0) / 60.0 AS w,
         coalesce(subscribers_gained, 0) AS s, coalesce(estimated_revenue, 0) AS r
  FROM channel_daily_metrics
  QUALIFY row_number() OVER (PARTITION BY date ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1),
d AS (
  SELECT * FROM video_daily_metrics
  QUALIFY row_number() OVER (PARTITION BY date, video_id ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1),
v AS (
  SELECT CAST(date AS DATE) AS date, sum(coalesce(views, 0)) AS v, sum(coalesce(estimated_minutes_watched, 0)) / 60.0 AS w,
         sum(coalesce(subscribers_gained, 0)) AS s, sum(coalesce(estimated_revenue, 0)) AS r
  FROM d GROUP BY date)
SELECT date, c.v AS channel_views, v.v AS video_views, c.v - v.v AS views_gap, c.w AS channel_watch_hours, v.w AS video_watch_hours,
       c.s AS channel_subscribers_gained, v.s AS video_subscribers_gained, c.s - v.s AS subscribers_gained_gap,
       c.r AS channel_revenue, v.r AS video_revenue
FROM c FULL JOIN v USING (date)
"""
