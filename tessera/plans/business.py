"""Reports across platforms: months at a glance, payments against orders, publishing and growth, exercise categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import year_month
from tessera.plans.content import CONTENT_CALENDAR_CTES
from tessera.plans.models import Models
from tessera.plans.revenue import LEDGER_CTES, REVENUE_BY_TRANSACTION_CTE
from tessera.plans.staging import (
    STAGE_CHANNEL_DAILY_SQL,
    STAGE_FORM_SUBMISSIONS_CTE,
    STAGE_LIST_MEMBERS_CTE,
    STAGE_PAGE_VIEWS_CTE,
    STAGE_PAID_CHARGES_CTE,
    with_ctes,
)
from tessera.plans.video import VIDEO_DIM_CTES

CURRENCIES = {"gbp": "£", "usd": "$", "eur": "€"}


def monthly_business_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write one row per month: traffic, watch hours, content, mailings, new members, assessments and revenue.

    Every source is summed up by month before they meet, so only a few rows per source do.
    """
    m = Models(spark, raw_dir)
    rows = F.count("*")
    code = F.lower("currency")
    revenue = {f"revenue_{c}": F.sum(F.when(code.isin(c, symbol) if c != "usd" else code == c, F.col("amount"))) for c, symbol in CURRENCIES.items()}
    sources = [
        (m.stage_page_views(), "date", {"page_views": rows}),
        (m.stage_video_daily(), "date", {"watch_hours": F.sum("watch_hours")}),
        (m.content_calendar(), "published_at", {"items_published": rows}),
        (m.raw.email_campaigns.where("status = 'sent'"), "send_time", {"campaigns_sent": rows}),
        (m.stage_list_members(), "subscribed_at", {"new_members": rows}),
        (m.stage_form_submissions(), "submitted_at", {"submissions": F.count_distinct("submission_id")}),
        (m.revenue_by_transaction(), "created_at", revenue),
    ]
    months = None
    for source, day, sums in sources:
        part = source.where(F.col(day).isNotNull()).groupBy(year_month(day).alias("year_month")).agg(*[v.alias(k) for k, v in sums.items()])
        months = months.unionByName(part, allowMissingColumns=True) if months else part
    names = [c for c in months.columns if c != "year_month"]
    return m.publish("monthly_business_overview", months.groupBy("year_month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]))


def reconcile_shop_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shop orders beside their card charges: missing ones on either side, and other amounts or currencies."""
    m = Models(spark, raw_dir)
    charges = m.stage_paid_charges().where("wc_order_id is not null").groupBy(F.col("wc_order_id").alias("order_id")).agg(
        F.count("*").alias("charges"), F.sum("amount").alias("charged"), F.sum("amount_refunded").alias("refunded"),
        F.min("currency").alias("currency"), F.max("currency").alias("other_currency"),
    )
    currency = F.lit(None).cast("string")
    for code, symbol in CURRENCIES.items():
        currency = F.when(F.col("currency_symbol") == symbol, code).otherwise(currency)
    orders = m.raw.shop_orders.select(
        F.col("id").cast("string").alias("order_id"), F.col("status").alias("order_status"), F.col("total").try_cast("double").alias("order_total"),
        currency.alias("order_currency"), F.lit(True).alias("ordered"),
        F.coalesce((F.col("payment_method") == "stripe") & F.col("status").isin("completed", "processing"), F.lit(False)).alias("by_card"),
    )
    cents = lambda c: F.round(F.col(c) * 100)
    agrees = (cents("order_total") == cents("charged")) & (F.col("currency") == F.col("order_currency")) & (F.col("other_currency") == F.col("order_currency"))
    state = F.when(F.col("ordered").isNull(), "no_order").when(F.col("charges").isNull(), "no_charge").when(agrees, "matched").otherwise("differs")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return orders.join(charges, "order_id", "full").where("by_card or charges is not null").select(
        "order_id", "order_status", "order_total", zero("charges"), zero("charged"), zero("refunded"), state.alias("state")
    )


def publish_lag_correlation(spark: SparkSession, raw_dir: str, max_lag: int = 28) -> DataFrame:
    """How publishing goes with assessment signups and subscriber growth up to ``max_lag`` days later, by content type.

    Only days on which something was published meet the daily series. The rest
    of a correlation follows from sums over the whole series.
    """
    m = Models(spark, raw_dir)
    signups = m.stage_form_submissions().where("submitted_at is not null").groupBy(F.to_date("submitted_at").alias("day")).agg(F.count_distinct("submission_id").alias("y"))
    days = signups.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low is not null").select(F.explode(F.sequence("low", "high")).alias("day"))
    signups = days.join(signups, "day", "left").select(F.lit("signups").alias("metric"), "day", F.coalesce("y", F.lit(0)).alias("y"))
    growth = m.stage_channel_daily().select(F.lit("subscribers"), "date", F.col("subscribers_gained") - F.col("subscribers_lost"))
    series = signups.union(growth).withColumn("y", F.col("y").cast("double"))
    totals = series.groupBy("metric").agg(
        F.count("*").alias("days"), F.avg("y").alias("mean"), F.var_pop("y").alias("spread"), (F.min("y") < F.max("y")).alias("varies")
    )
    published = m.content_calendar().where("published_at is not null").groupBy("content_type", F.col("published_at").alias("on")).agg(F.count("*").cast("double").alias("x"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")
    later = published.select("content_type", "x", "on", lags).withColumn("day", F.date_add("on", F.col("lag_days")))
    met = later.join(series.join(totals, "metric"), "day").groupBy("content_type", "metric", "lag_days").agg(
        F.count("*").alias("met"), F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * (F.col("y") - F.col("mean"))).alias("sxy"), (F.min("x") < F.max("x")).alias("x_varies"),
    )
    metrics = F.explode(F.array(F.lit("signups"), F.lit("subscribers"))).alias("metric")
    cases = published.select("content_type").distinct().select("content_type", metrics).select("*", lags).join(totals, "metric")
    varies = F.col("varies") & (F.col("x_varies") | (F.col("met") < F.col("days")))
    x_spread = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("days")
    return cases.join(met, ["content_type", "metric", "lag_days"], "left").select(
        "content_type", "metric", "lag_days", "days", F.when(varies, F.col("sxy") / F.sqrt(x_spread * F.col("spread") * F.col("days"))).alias("correlation")
    )


def exercise_category_performance(spark: SparkSession, raw_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Reach, revenue and the median watch hours of a video's first year, by exercise category."""
    m = Models(spark, raw_dir)
    videos = m.video_dim().where("content_type = 'exercise' and exercise_category is not null").select("video_id", "exercise_category", "publish_date")
    year_end = F.add_months("publish_date", 12)
    first_year = (F.col("date") >= F.col("publish_date")) & (F.col("date") < year_end)
    names = ("watch_hours", "views", "estimated_revenue", "subscribers_gained")
    sums = m.stage_video_daily().join(videos.select("video_id", "publish_date"), "video_id").groupBy("video_id").agg(
        *[F.sum(c).alias(c) for c in names], F.sum(F.when(first_year, F.col("watch_hours"))).alias("first_year")
    )
    whole = year_end <= F.lit(as_of)
    total = lambda c: F.sum(F.coalesce(c, F.lit(0)))
    return videos.join(sums, "video_id", "left").groupBy("exercise_category").agg(
        F.count("*").alias("videos"), total("watch_hours").alias("watch_hours"), total("views").alias("views"), total("estimated_revenue").alias("revenue"),
        total("subscribers_gained").alias("subscribers_gained"), F.count(F.when(whole, 1)).alias("first_year_videos"),
        F.median(F.when(whole, F.coalesce("first_year", F.lit(0.0)))).alias("median_first_year_watch_hours"),
    )


MONTHLY_BUSINESS_OVERVIEW_SQL = with_ctes(
    CONTENT_CALENDAR_CTES
    | LEDGER_CTES
    | {
        "views": STAGE_PAGE_VIEWS_CTE,
        "members": STAGE_LIST_MEMBERS_CTE,
        "forms": STAGE_FORM_SUBMISSIONS_CTE,
        "paid": REVENUE_BY_TRANSACTION_CTE,
        "facts_by_day": """
          SELECT 'page_views' AS k, CAST(date AS DATE) AS d, 1.0 AS v FROM views
          UNION ALL SELECT 'watch_hours', CAST(date AS DATE), watch_hours FROM stg_video_daily
          UNION ALL SELECT 'items_published', CAST(published_at AS DATE), 1 FROM calendar
          UNION ALL SELECT 'campaigns_sent', CAST(send_time AS DATE), 1 FROM email_campaigns WHERE status = 'sent'
          UNION ALL SELECT 'new_members', CAST(subscribed_at AS DATE), 1 FROM members
          UNION ALL SELECT 'submissions', CAST(d AS DATE), 1 FROM (SELECT DISTINCT submission_id, date_trunc('month', submitted_at) AS d FROM forms)
          UNION ALL SELECT CASE WHEN lower(currency) IN ('gbp', '£') THEN 'gbp' WHEN lower(currency) = 'usd' THEN 'usd'
                                WHEN lower(currency) IN ('eur', '€') THEN 'eur' END, CAST(created_at AS DATE), amount FROM paid""",
    },
    "SELECT strftime(d, '%Y-%m') AS year_month, "
    + ", ".join(f"CAST(coalesce(sum(v) FILTER (k = '{k}'), 0) AS BIGINT) AS {k}" for k in ("page_views", "items_published", "campaigns_sent", "new_members", "submissions"))
    + ", coalesce(sum(v) FILTER (k = 'watch_hours'), 0) AS watch_hours, "
    + ", ".join(f"coalesce(sum(v) FILTER (k = '{c}'), 0) AS revenue_{c}" for c in CURRENCIES)
    + " FROM facts_by_day WHERE d IS NOT NULL GROUP BY 1",
)

RECONCILE_SHOP_PAYMENTS_SQL = with_ctes(
    {"paid": STAGE_PAID_CHARGES_CTE},
    """
SELECT coalesce(c.wc_order_id, CAST(o.id AS VARCHAR)) AS order_id, any_value(o.status) AS order_status, any_value(CAST(o.total AS DOUBLE)) AS order_total,
       count(c.charge_id) AS charges, coalesce(sum(c.amount), 0) AS charged, coalesce(sum(c.amount_refunded), 0) AS refunded,
       CASE WHEN count(o.id) = 0 THEN 'no_order' WHEN count(c.charge_id) = 0 THEN 'no_charge'
            WHEN abs(any_value(CAST(o.total AS DOUBLE)) - sum(c.amount)) < 0.005
                 AND bool_and((o.currency_symbol, c.currency) IN (('£', 'gbp'), ('$', 'usd'), ('€', 'eur'))) THEN 'matched' ELSE 'differs' END AS state
FROM (SELECT * FROM paid WHERE wc_order_id IS NOT NULL) c FULL JOIN shop_orders o ON c.wc_order_id = CAST(o.id AS VARCHAR)
WHERE c.charge_id IS NOT NULL OR (o.payment_method = 'stripe' AND o.status IN ('completed', 'processing'))
GROUP BY 1""",
)

PUBLISH_LAG_CORRELATION_SQL = with_ctes(
    CONTENT_CALENDAR_CTES
    | {
        "forms": STAGE_FORM_SUBMISSIONS_CTE,
        "channel": STAGE_CHANNEL_DAILY_SQL,
        "signups": "SELECT CAST(submitted_at AS DATE) AS day, count(DISTINCT submission_id) AS y FROM forms GROUP BY 1",
        "series": """
          SELECT 'signups' AS metric, CAST(t.day AS DATE) AS day, coalesce(y, 0) AS y
          FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM signups) t LEFT JOIN signups s ON s.day = t.day
          UNION ALL SELECT 'subscribers', date, subscribers_gained - subscribers_lost FROM channel""",
        "published": "SELECT content_type, CAST(published_at AS DATE) AS day, count(*) AS x FROM calendar WHERE published_at IS NOT NULL GROUP BY ALL",
    },
    """
SELECT t.content_type, metric, CAST(lag AS INTEGER) AS lag_days, count(*) AS days,
       CASE WHEN min(y) < max(y) AND min(coalesce(x, 0)) < max(coalesce(x, 0)) THEN corr(y, coalesce(x, 0)) END AS correlation
FROM series CROSS JOIN (SELECT DISTINCT content_type FROM published) t CROSS JOIN range(29) r(lag)
LEFT JOIN published p ON p.content_type = t.content_type AND p.day = series.day - CAST(lag AS INTEGER)
GROUP BY ALL""",
)

EXERCISE_CATEGORY_PERFORMANCE_SQL = with_ctes(
    VIDEO_DIM_CTES
    | {
        "per_video": """
          SELECT v.video_id, exercise_category, publish_date + INTERVAL 12 MONTH <= DATE '2025-12-31' AS whole, sum(watch_hours) AS w, sum(views) AS n,
                 sum(estimated_revenue) AS r, sum(subscribers_gained) AS s,
                 coalesce(sum(watch_hours) FILTER (d.date >= publish_date AND d.date < publish_date + INTERVAL 12 MONTH), 0) AS y
          FROM video_dim v LEFT JOIN stg_video_daily d USING (video_id)
          WHERE content_type = 'exercise' AND exercise_category IS NOT NULL GROUP BY ALL"""
    },
    """
SELECT exercise_category, count(*) AS videos, coalesce(sum(w), 0) AS watch_hours, coalesce(sum(n), 0) AS views, coalesce(sum(r), 0) AS revenue,
       coalesce(sum(s), 0) AS subscribers_gained, count(*) FILTER (whole) AS first_year_videos, median(y) FILTER (whole) AS median_first_year_watch_hours
FROM per_video GROUP BY 1""",
)
