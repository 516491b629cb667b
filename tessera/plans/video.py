"""Video marts: dimension, daily facts, monthly totals, lifecycle and decay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.config import DEFAULT_RULES, Rules
from tessera.functions import quarter_since, year_month, year_month_sort
from tessera.operators import percentile_bands
from tessera.plans.staging import STAGE_VIDEO_DAILY_CTE, STAGE_VIDEO_METADATA_CTE, with_ctes


def video_dim(metadata: DataFrame, playlists: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per video with ``content_type`` and ``exercise_category``.

    ``exercise`` when the video belongs to the parent playlist; the category
    is the alphabetically first other playlist title (binary order). Both
    come from one grouped pass over memberships. Excluded videos stay in the
    table as ``other`` with no category.
    """
    parent = F.lit(rules.parent_playlist)
    memberships = playlists
    if rules.excluded_videos:
        memberships = memberships.where(~F.col("video_id").isin(*rules.excluded_videos))
    flags = memberships.groupBy("video_id").agg(
        F.max((F.col("playlist_title") == parent).cast("int")).alias("_in_parent"),
        F.min(F.when(F.col("playlist_title") != parent, F.col("playlist_title"))).alias("exercise_category"),
    )
    dim = metadata.join(flags, "video_id", "left")
    return dim.select(
        "video_id",
        "title",
        "publish_date",
        "duration_iso",
        "tags",
        F.when(F.col("_in_parent") == 1, F.lit("exercise")).otherwise(F.lit("other")).alias("content_type"),
        "exercise_category",
    )


FACT_COLUMNS = (
    "date",
    "video_id",
    "title",
    "content_type",
    "exercise_category",
    "watch_hours",
    "views",
    "estimated_revenue",
    "subscribers_gained",
    "likes",
    "comments",
    "shares",
)


def video_daily_facts(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """Per video and day metrics with title, type and category; unknown videos kept."""
    attrs = dim.select("video_id", "title", "content_type", "exercise_category")
    return daily.join(attrs, "video_id", "left").select(*FACT_COLUMNS)


def video_calendar(daily: DataFrame, dim: DataFrame) -> DataFrame:
    """The daily facts without the title."""
    return video_daily_facts(daily, dim).drop("title")


def monthly_watch_hours_by_type(facts: DataFrame) -> DataFrame:
    """Calendar-month watch hours per content type; unknown videos drop out."""
    known = facts.where(F.col("content_type").isNotNull())
    return known.groupBy(
        year_month("date").alias("year_month"),
        year_month_sort("date").alias("year_month_sort"),
        F.col("content_type"),
    ).agg(F.sum("watch_hours").alias("watch_hours"))


def orphan_video_days(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Daily facts whose video is missing from the video dimension."""
    return facts.where(F.col("video_id").isNotNull()).join(dim.select("video_id"), "video_id", "left_anti").select(
        *FACT_COLUMNS
    )


def video_quarterly_performance(
    daily: DataFrame, dim: DataFrame, as_of: dt.date | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Metrics per video and quarter since publication.

    Quarter ``q`` covers ``[p + 3(q-1) months, p + 3q months)`` with month-end
    clamping; days outside quarters 1..N and undated videos drop out. Sums of
    money are taken as decimals and rounded half up to cents.
    """
    as_of = as_of or rules.as_of
    dated = daily.join(dim.where(F.col("publish_date").isNotNull()).select("video_id", "publish_date"), "video_id")
    q = quarter_since("publish_date", "date")
    rows = dated.withColumn("quarter_number", q).where(
        F.col("quarter_number").between(1, rules.lifecycle_quarters)
    )
    agg = rows.groupBy("video_id", "quarter_number", "publish_date").agg(
        F.round(F.sum(F.col("watch_hours").cast("decimal(38,12)")), 2).cast("double").alias("total_watch_hours"),
        F.round(F.sum(F.col("estimated_revenue").cast("decimal(38,12)")), 2).cast("double").alias("total_revenue"),
        F.sum("views").cast("long").alias("total_views"),
        F.sum("subscribers_gained").cast("long").alias("total_subscribers_gained"),
        F.min("date").alias("quarter_start_date"),
        F.max("date").alias("quarter_end_date"),
    )
    complete = F.add_months(F.col("publish_date"), F.col("quarter_number") * 3) <= F.lit(as_of)
    return agg.select(
        "video_id",
        "quarter_number",
        "publish_date",
        "total_watch_hours",
        "total_revenue",
        "total_views",
        "total_subscribers_gained",
        "quarter_start_date",
        "quarter_end_date",
        complete.alias("is_complete_quarter"),
    )


def decay_inputs(perf: DataFrame, dim: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Cumulative watch hours per exercise video over its complete quarters.

    The running sum adds the already rounded quarterly hours, over at most
    ``lifecycle_quarters`` rows per video.
    """
    chosen = dim.where(
        (F.col("content_type") == "exercise") & F.col("exercise_category").isin(*rules.decay_categories)
    ).select("video_id")
    kept = perf.where(F.col("is_complete_quarter")).join(chosen, "video_id", "left_semi")
    w = Window.partitionBy("video_id").orderBy("quarter_number").rowsBetween(Window.unboundedPreceding, 0)
    return kept.select("video_id", "quarter_number", F.sum("total_watch_hours").over(w).alias("cumulative_wh"))


DECAY_BANDS = ("p25_cumulative_wh", "p50_cumulative_wh", "p75_cumulative_wh")


def exercise_decay_curve(perf: DataFrame, dim: DataFrame, rules: Rules = DEFAULT_RULES, approx_accuracy: int | None = None) -> DataFrame:
    """P25/P50/P75 of cumulative watch hours per quarter across exercise videos.

    Quarters with fewer than ``decay_min_videos`` videos are dropped. With
    ``approx_accuracy`` the bands come from ``percentile_approx``.
    """
    cum = decay_inputs(perf, dim, rules)
    bands = percentile_bands(
        cum,
        ["quarter_number"],
        "cumulative_wh",
        [0.25, 0.5, 0.75],
        DECAY_BANDS,
        min_n=rules.decay_min_videos,
        count_name="n_videos",
        count_distinct="video_id",
        approx_accuracy=approx_accuracy,
    )
    return bands.orderBy("quarter_number")


def decay_rate_fit(perf: DataFrame, dim: DataFrame, horizon: int = 4, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per exercise video, fit ``ln(hours) = a + b * quarter`` and project ahead.

    Least squares in closed form from five grouped sums, so the fit is one
    aggregate. Uses complete quarters with positive hours; needs at least
    three of them. ``decay_rate`` is ``-b`` (the share lost per quarter is
    ``1 - exp(b)``). Output: one row per video and projected quarter.
    """
    base = perf.where(F.col("is_complete_quarter") & (F.col("total_watch_hours") > 0))
    x, y = F.col("quarter_number").cast("double"), F.log(F.col("total_watch_hours"))
    fit = base.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_quarters"),
        F.sum(x).alias("sx"),
        F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"),
        F.sum(y * y).alias("syy"),
        F.max("quarter_number").alias("last_quarter"),
    ).where(F.col("n_quarters") >= 3)
    n = F.col("n_quarters").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den
    fit = fit.where(den != 0).withColumn("slope", slope)
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / n)
    ss_tot = F.col("syy") - F.col("sy") * F.col("sy") / n
    ss_res = (
        F.col("syy")
        - 2 * F.col("intercept") * F.col("sy")
        - 2 * F.col("slope") * F.col("sxy")
        + n * F.col("intercept") * F.col("intercept")
        + 2 * F.col("intercept") * F.col("slope") * F.col("sx")
        + F.col("slope") * F.col("slope") * F.col("sxx")
    )
    fit = fit.withColumn("r_squared", F.when(ss_tot > 0, 1 - ss_res / ss_tot))
    ahead = fit.select(
        "video_id",
        "n_quarters",
        "slope",
        "intercept",
        "r_squared",
        F.explode(F.sequence(F.col("last_quarter") + 1, F.col("last_quarter") + horizon)).alias("quarter_number"),
    )
    chosen = dim.where(F.col("content_type") == "exercise").select("video_id", "exercise_category")
    return ahead.join(chosen, "video_id").select(
        "video_id",
        "exercise_category",
        F.col("quarter_number").cast("int").alias("quarter_number"),
        F.exp(F.col("intercept") + F.col("slope") * F.col("quarter_number")).alias("projected_watch_hours"),
        (-F.col("slope")).alias("decay_rate"),
        F.col("n_quarters").cast("long").alias("quarters_fitted"),
        "r_squared",
    )


def watch_hours_forecast(monthly: DataFrame, horizon: int = 6, min_months: int = 3) -> DataFrame:
    """Linear-trend forecast of monthly watch hours per content type.

    Month index ``t`` counts months since 2000-01; per type, least squares
    ``hours = a + b t`` from grouped sums, then ``horizon`` months after the
    last observed month. Types with fewer than ``min_months`` months skip.
    """
    t = ((F.col("year_month_sort") / 100).cast("int") - 2000) * 12 + (F.col("year_month_sort") % 100) - 1
    base = monthly.withColumn("t", t.cast("double"))
    fit = base.groupBy("content_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("sx"),
        F.sum("watch_hours").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("sxx"),
        F.sum(F.col("t") * F.col("watch_hours")).alias("sxy"),
        F.max("t").alias("last_t"),
    ).where(F.col("n") >= min_months)
    n = F.col("n").cast("double")
    den = n * F.col("sxx") - F.col("sx") * F.col("sx")
    fit = fit.where(den != 0).withColumn("slope", (n * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / n)
    ahead = fit.select(
        "content_type",
        "slope",
        "intercept",
        F.explode(F.sequence(F.col("last_t").cast("int") + 1, F.col("last_t").cast("int") + horizon)).alias("t"),
    )
    month = F.add_months(F.lit(dt.date(2000, 1, 1)), F.col("t"))
    return ahead.select(
        year_month(month).alias("year_month"),
        year_month_sort(month).alias("year_month_sort"),
        "content_type",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * F.col("t")).alias("forecast_watch_hours"),
        F.col("slope").alias("trend_per_month"),
    )


CHANNEL_COLUMNS = (
    "date",
    "views",
    "watch_hours",
    "subscribers_gained",
    "subscribers_lost",
    "subscribers_net",
    "estimated_revenue",
    "likes",
    "comments",
    "shares",
)


def channel_daily(channel: DataFrame) -> DataFrame:
    """Channel-level daily metrics fact: all columns of the staged channel table."""
    return channel.select(*CHANNEL_COLUMNS)


# Reference SQL (DuckDB) over the raw tables. Quarters are found by joining
# each day to the explicit 3-month ranges since publication (month arithmetic
# clamps to month end), which checks the closed form used above.
VIDEO_DIM_CTES = {
    "stg_meta": STAGE_VIDEO_METADATA_CTE,
    "stg_video_daily": STAGE_VIDEO_DAILY_CTE,
    "video_dim": """
      SELECT m.video_id, m.title, m.publish_date, m.duration_iso, m.tags,
             CASE WHEN e.video_id IS NOT NULL THEN 'exercise' ELSE 'other' END AS content_type,
             c.category AS exercise_category
      FROM stg_meta m
      LEFT JOIN (SELECT DISTINCT video_id FROM video_playlists
                 WHERE playlist_title = 'Guided Exercises' AND video_id <> 'JN6_DzrYWTB') e USING (video_id)
      LEFT JOIN (SELECT video_id, min(playlist_title) AS category FROM video_playlists
                 WHERE playlist_title <> 'Guided Exercises' AND video_id <> 'JN6_DzrYWTB' GROUP BY video_id) c
        USING (video_id)""",
    "facts": """
      SELECT d.date, d.video_id, v.title, v.content_type, v.exercise_category, d.watch_hours, d.views,
             d.estimated_revenue, d.subscribers_gained, d.likes, d.comments, d.shares
      FROM stg_video_daily d LEFT JOIN video_dim v USING (video_id)""",
    "perf": """
      SELECT d.video_id, q.q AS quarter_number, v.publish_date,
             round(sum(d.watch_hours), 2) AS total_watch_hours, round(sum(d.estimated_revenue), 2) AS total_revenue,
             sum(d.views) AS total_views, sum(d.subscribers_gained) AS total_subscribers_gained,
             min(d.date) AS quarter_start_date, max(d.date) AS quarter_end_date,
             (v.publish_date + to_months(3 * q.q)) <= DATE '2025-12-31' AS is_complete_quarter
      FROM stg_video_daily d
      JOIN video_dim v USING (video_id)
      JOIN (SELECT range AS q FROM range(1, 21)) q
        ON d.date >= v.publish_date + to_months(3 * (q.q - 1)) AND d.date < v.publish_date + to_months(3 * q.q)
      WHERE v.publish_date IS NOT NULL
      GROUP BY d.video_id, q.q, v.publish_date""",
}

VIDEO_DIM_SQL = with_ctes(VIDEO_DIM_CTES, "SELECT * FROM video_dim")
VIDEO_DAILY_FACTS_SQL = with_ctes(VIDEO_DIM_CTES, "SELECT * FROM facts")
VIDEO_CALENDAR_SQL = with_ctes(VIDEO_DIM_CTES, "SELECT * EXCLUDE (title) FROM facts")
ORPHAN_VIDEO_DAYS_SQL = with_ctes(
    VIDEO_DIM_CTES, "SELECT * FROM facts WHERE video_id NOT IN (SELECT video_id FROM video_dim)"
)
MONTHLY_WATCH_HOURS_BY_TYPE_SQL = with_ctes(
    VIDEO_DIM_CTES,
    "SELECT strftime(date, '%Y-%m') AS year_month, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month_sort, "
    "content_type, sum(watch_hours) AS watch_hours FROM facts WHERE content_type IS NOT NULL GROUP BY ALL",
)
VIDEO_QUARTERLY_PERFORMANCE_SQL = with_ctes(VIDEO_DIM_CTES, "SELECT * FROM perf")
EXERCISE_DECAY_CURVE_SQL = with_ctes(
    {
        **VIDEO_DIM_CTES,
        "cum": """
          SELECT p.video_id, p.quarter_number,
                 sum(p.total_watch_hours) OVER (PARTITION BY p.video_id ORDER BY p.quarter_number
                                                ROWS UNBOUNDED PRECEDING) AS cumulative_wh
          FROM perf p JOIN video_dim v USING (video_id)
          WHERE v.content_type = 'exercise' AND p.is_complete_quarter
            AND v.exercise_category IN ('Core Method', 'Inner Dialogue', 'Dream Work', 'Symbol Study',
                                        'Emotion Practice', 'Mythic Figures')""",
    },
    "SELECT CAST(quarter_number AS INTEGER) AS quarter_number, count(*) AS n_videos, "
    "quantile_cont(cumulative_wh, 0.25) AS p25_cumulative_wh, quantile_cont(cumulative_wh, 0.5) AS p50_cumulative_wh, "
    "quantile_cont(cumulative_wh, 0.75) AS p75_cumulative_wh FROM cum GROUP BY quarter_number "
    "HAVING count(*) >= 10 ORDER BY quarter_number",
)
