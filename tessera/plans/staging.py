"""Staging jobs: one cleaned, typed table per raw source.

Each job takes :class:`~tessera.sources.RawTables` and returns a lazy
DataFrame. Staging fixes column names and types, normalises identities
(emails), decodes nested and mixed-type fields and keeps the current row
where a source lands several versions of one record. Timestamps are
returned as ``timestamp`` values in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.config import DEFAULT_RULES, Rules
from tessera.functions import currency_code, normalize_email, param_value, url_number
from tessera.operators import keep_one
from tessera.sources import RawTables


def _ts(c: str):
    return F.col(c).cast("timestamp")


def stage_page_views(raw: RawTables) -> DataFrame:
    """Page-view events with date, page URL, source and medium (repeats kept)."""
    ev = raw.web_events.where(F.col("event_name") == "page_view")
    return ev.select(
        F.try_to_date("event_date", "yyyyMMdd").alias("date"),
        param_value("event_params", "page_location").alias("page_location"),
        param_value("event_params", "medium").alias("medium"),
        param_value("event_params", "source").alias("source"),
    )


def page_view_visits(raw: RawTables) -> DataFrame:
    """Page views with the visitor and the analytics session they belong to."""
    ev = raw.web_events.where(F.col("event_name") == "page_view")
    return ev.select(
        F.try_to_date("event_date", "yyyyMMdd").alias("date"),
        param_value("event_params", "page_location").alias("page_location"),
        param_value("event_params", "medium").alias("medium"),
        param_value("event_params", "source").alias("source"),
        F.col("user_pseudo_id"),
        param_value("event_params", "ga_session_id", "int_value").alias("ga_session_id"),
    )


def stage_form_submissions(raw: RawTables) -> DataFrame:
    """Both assessment forms as one typed table; clarity scores parsed from the results URL."""
    f = raw.form_submissions
    url = F.col("answers___157__answer")
    return f.select(
        F.col("id").alias("submission_id"),
        _ts("created_at").alias("submitted_at"),
        normalize_email("answers___65__answer").alias("email"),
        F.col("answers___64__answer__first").alias("first_name"),
        F.col("answers___64__answer__last").alias("last_name"),
        F.col("answers___101__answer").alias("personality_type"),
        url.alias("results_url"),
        F.col("answers___158__answer").alias("checkout_url"),
        url_number(url, "clarity_e").alias("clarity_e"),
        url_number(url, "clarity_s").alias("clarity_s"),
        url_number(url, "clarity_t").alias("clarity_t"),
        url_number(url, "clarity_j").alias("clarity_j"),
        F.col("form").alias("submission_source"),
    )


def stage_email_campaigns(raw: RawTables, rate_fallback: bool = False) -> DataFrame:
    """Sent campaigns with report figures.

    Rates come from the double-typed columns only, as the loader splits
    whole-number rates into a separate long column; ``rate_fallback`` reads
    that column when the double one is NULL.
    """
    c = raw.email_campaigns.where(F.col("status") == "sent")

    def rate(name: str):
        typed = F.col(f"report_summary__{name}__v_double")
        if rate_fallback:
            return F.coalesce(typed, F.col(f"report_summary__{name}").cast("double"))
        return typed

    return c.select(
        F.col("id").alias("campaign_id"),
        F.col("status"),
        F.col("emails_sent"),
        _ts("send_time").alias("sent_at"),
        F.col("settings__title").alias("title"),
        F.col("settings__subject_line").alias("subject_line"),
        F.col("report_summary__opens").alias("opens"),
        F.col("report_summary__unique_opens").alias("unique_opens"),
        F.col("report_summary__clicks").alias("clicks"),
        F.col("report_summary__subscriber_clicks").alias("subscriber_clicks"),
        rate("open_rate").alias("open_rate"),
        rate("click_rate").alias("click_rate"),
    )


def stage_email_activity(raw: RawTables) -> DataFrame:
    """One row per recipient action (open, click, bounce)."""
    a = raw.email_activity.select(
        normalize_email("email_address").alias("email"),
        F.col("campaign_id"),
        F.explode("activity").alias("act"),
    )
    return a.select(
        "email",
        "campaign_id",
        F.col("act.action").alias("action"),
        F.col("act.timestamp").cast("timestamp").alias("actioned_at"),
        F.col("act.url").alias("url"),
    )


def stage_list_members(raw: RawTables) -> DataFrame:
    """Current member per normalised email: the most recently changed record."""
    m = raw.list_members.withColumn("email", normalize_email("email_address"))
    latest = keep_one(
        m,
        ["email"],
        [F.col("last_changed").desc_nulls_last(), F.col("_dlt_load_id").desc_nulls_last(), F.col("_dlt_id").desc_nulls_last()],
    )
    return latest.select(
        F.col("id").alias("member_id"),
        "email",
        "status",
        F.col("source").alias("signup_source"),
        _ts("timestamp_signup").alias("subscribed_at"),
        _ts("timestamp_opt").alias("opted_in_at"),
        _ts("last_changed").alias("last_changed_at"),
        F.col("merge_fields__fname").alias("first_name"),
        F.col("merge_fields__ptype").alias("personality_type"),
        F.col("merge_fields__pdaurl").alias("pda_url"),
        F.col("stats__avg_open_rate").alias("avg_open_rate"),
        F.col("stats__avg_click_rate").alias("avg_click_rate"),
    )


def stage_podcast_episodes(raw: RawTables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Episodes of the tracked shows with duration in minutes and a show tag."""
    show = F.lit(None).cast("string")
    for show_id, tag in rules.podcast_shows:
        show = F.when(F.col("show_id") == show_id, F.lit(tag)).otherwise(show)
    p = raw.podcast_episodes.withColumn("podcast", show).where(F.col("podcast").isNotNull())
    return p.select(
        F.col("id").alias("episode_id"),
        F.col("name").alias("title"),
        F.col("description"),
        F.col("release_date"),
        (F.col("duration_ms").cast("double") / F.lit(60000.0)).alias("duration_minutes"),
        F.col("podcast"),
        F.col("external_urls.spotify").alias("spotify_url"),
    )


def stage_paid_charges(raw: RawTables) -> DataFrame:
    """Paid, not refunded card charges, flattened, with amounts in currency units."""
    c = raw.payment_charges.where((F.col("paid") == F.lit(True)) & (F.col("refunded") == F.lit(False)))
    return c.select(
        F.col("id").alias("charge_id"),
        F.col("payment_intent").alias("payment_intent_id"),
        F.col("payment_method").alias("payment_method_id"),
        F.col("customer.id").alias("customer_id"),
        normalize_email(F.col("customer.email")).alias("email"),
        (F.col("amount") / F.lit(100.0)).alias("amount"),
        (F.col("amount_captured") / F.lit(100.0)).alias("amount_captured"),
        (F.col("amount_refunded") / F.lit(100.0)).alias("amount_refunded"),
        "currency",
        "status",
        "paid",
        "refunded",
        "disputed",
        "captured",
        F.timestamp_seconds("created").alias("created_at"),
        "description",
        F.col("payment_method_details.type").alias("payment_method_type"),
        F.col("payment_method_details.card.brand").alias("card_brand"),
        F.col("payment_method_details.card.country").alias("card_country"),
        F.col("payment_method_details.card.last4").alias("card_last4"),
        F.col("metadata.order_id").alias("wc_order_id"),
        F.col("metadata.vendor").alias("vendor"),
        "invoice",
    )


def stage_video_metadata(raw: RawTables) -> DataFrame:
    """One metadata row per video: the earliest-dated record."""
    v = raw.video_metadata.withColumn("publish_date", F.try_to_date("publish_date", "yyyy-MM-dd"))
    first = keep_one(v, ["video_id"], [F.col("publish_date").asc_nulls_last(), F.col("_dlt_id").asc()])
    return first.select("video_id", "title", "publish_date", "duration_iso", "tags")


def stage_video_playlists(raw: RawTables) -> DataFrame:
    """Playlist membership of videos (repeated memberships stay)."""
    return raw.video_playlists.select("video_id", "playlist_id", "playlist_title")


def stage_shop_order_lines(raw: RawTables) -> DataFrame:
    """Completed or processing orders, one row per line item; orders without lines kept."""
    o = raw.shop_orders.where(F.col("status").isin("completed", "processing"))
    o = o.select("*", F.explode_outer("line_items").alias("li"))
    return o.select(
        F.col("id").alias("order_id"),
        normalize_email(F.col("billing.email")).alias("email"),
        F.col("status").alias("order_status"),
        F.col("total").try_cast("double").alias("order_total"),
        currency_code("currency_symbol").alias("currency"),
        "payment_method",
        "payment_method_title",
        _ts("date_created").alias("created_at"),
        _ts("date_paid").alias("paid_at"),
        F.col("transaction_id").alias("stripe_charge_id"),
        F.col("li.name").alias("product_name"),
        F.col("li.product_id").alias("product_id"),
        F.col("li.quantity").alias("quantity"),
        F.col("li.total").try_cast("double").alias("line_total"),
    )


def stage_blog_posts(raw: RawTables) -> DataFrame:
    """Published posts with slug, title, dates and URL."""
    p = raw.blog_posts.where(F.col("status") == "publish")
    return p.select(
        F.col("id").alias("post_id"),
        "slug",
        F.col("title__rendered").alias("title"),
        _ts("date").alias("published_at"),
        _ts("modified").alias("modified_at"),
        "status",
        F.col("link").alias("url"),
    )


VIDEO_METRICS = ("views", "subscribers_gained", "likes", "comments", "shares")


def latest_video_rows(df: DataFrame) -> DataFrame:
    """The latest load of each (video, day): greatest load id, then row id."""
    return keep_one(df, ["video_id", "date"], [F.col("_dlt_load_id").desc(), F.col("_dlt_id").desc()])


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def shape_video_daily(df: DataFrame) -> DataFrame:
    """Typed video-day columns: NULL metrics as 0, watch time in hours."""
    z = _zero
    return df.select(
        F.col("video_id"),
        F.col("date").try_cast("date").alias("date"),
        z("views").cast("long").alias("views"),
        (F.coalesce(F.col("estimated_minutes_watched"), F.lit(0)).cast("double") / F.lit(60.0)).alias("watch_hours"),
        F.coalesce(F.col("estimated_revenue"), F.lit(0.0)).cast("double").alias("estimated_revenue"),
        z("subscribers_gained").cast("long").alias("subscribers_gained"),
        z("likes").cast("long").alias("likes"),
        z("comments").cast("long").alias("comments"),
        z("shares").cast("long").alias("shares"),
        F.coalesce(F.col("average_view_duration"), F.lit(0.0)).cast("double").alias("average_view_duration_seconds"),
        F.coalesce(F.col("average_view_percentage"), F.lit(0.0)).cast("double").alias("average_view_percentage"),
    )


def stage_video_daily(raw: RawTables) -> DataFrame:
    """Latest loaded metrics per video and day, missing metrics as zero."""
    return shape_video_daily(latest_video_rows(raw.video_daily_metrics))


CHANNEL_METRICS = (
    "views",
    "estimated_minutes_watched",
    "subscribers_gained",
    "subscribers_lost",
    "estimated_revenue",
    "likes",
    "comments",
    "shares",
)


def stage_channel_daily(channel_rows: DataFrame) -> DataFrame:
    """Latest load per channel day, NULL metrics as 0, net subscribers added.

    ``channel_rows`` has the channel report layout: ``date`` text, the
    metrics in ``CHANNEL_METRICS`` (``subscribers_net`` optional) and the
    load columns ``_dlt_load_id`` and ``_dlt_id``.
    """
    latest = keep_one(
        channel_rows.withColumn("_day", F.col("date").try_cast("date")),
        ["_day"],
        [F.col("_dlt_load_id").desc(), F.col("_dlt_id").desc()],
    )
    z = _zero
    net = F.col("subscribers_net") if "subscribers_net" in channel_rows.columns else None
    gained, lost = z("subscribers_gained").cast("long"), z("subscribers_lost").cast("long")
    return latest.select(
        F.col("_day").alias("date"),
        z("views").cast("long").alias("views"),
        (z("estimated_minutes_watched").cast("double") / F.lit(60.0)).alias("watch_hours"),
        gained.alias("subscribers_gained"),
        lost.alias("subscribers_lost"),
        (F.coalesce(net, gained - lost) if net is not None else gained - lost).cast("long").alias("subscribers_net"),
        F.coalesce(F.col("estimated_revenue"), F.lit(0.0)).cast("double").alias("estimated_revenue"),
        z("likes").cast("long").alias("likes"),
        z("comments").cast("long").alias("comments"),
        z("shares").cast("long").alias("shares"),
    )


# Reference SQL (DuckDB) for the staging tables, as named CTE bodies that
# the mart SQL reuses. Each reads the raw tables registered under their names.
WS_CHARS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"


def _norm_sql(expr: str) -> str:
    return f"lower(trim({expr}, {WS_CHARS}))"


def _clarity_sql(letter: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(answers___157__answer, 'clarity_{letter}=([0-9.]*)', 1), '') AS DOUBLE) AS clarity_{letter}"


STAGE_FORM_SUBMISSIONS_CTE = f"""
SELECT id AS submission_id, created_at AS submitted_at, {_norm_sql('answers___65__answer')} AS email,
       answers___64__answer__first AS first_name, answers___64__answer__last AS last_name,
       answers___101__answer AS personality_type, answers___157__answer AS results_url,
       answers___158__answer AS checkout_url, {_clarity_sql('e')}, {_clarity_sql('s')}, {_clarity_sql('t')},
       {_clarity_sql('j')}, form AS submission_source
FROM form_submissions
"""

STAGE_PAID_CHARGES_CTE = f"""
SELECT id AS charge_id, payment_intent AS payment_intent_id, payment_method AS payment_method_id,
       customer.id AS customer_id, {_norm_sql('customer.email')} AS email,
       amount / 100.0::DOUBLE AS amount, amount_captured / 100.0::DOUBLE AS amount_captured,
       amount_refunded / 100.0::DOUBLE AS amount_refunded, currency, status, paid, refunded, disputed, captured,
       make_timestamp(created * 1000000) AS created_at, description,
       payment_method_details.type AS payment_method_type, payment_method_details.card.brand AS card_brand,
       payment_method_details.card.country AS card_country, payment_method_details.card.last4 AS card_last4,
       metadata.order_id AS wc_order_id, metadata.vendor AS vendor, invoice
FROM payment_charges
WHERE paid AND refunded = false
"""

STAGE_SHOP_ORDER_LINES_CTE = f"""
SELECT id AS order_id, {_norm_sql('billing.email')} AS email, status AS order_status,
       TRY_CAST(total AS DOUBLE) AS order_total, lower(replace(currency_symbol, '$', 'usd')) AS currency,
       payment_method, payment_method_title, date_created AS created_at, date_paid AS paid_at,
       transaction_id AS stripe_charge_id, li.name AS product_name, li.product_id AS product_id,
       li.quantity AS quantity, TRY_CAST(li.total AS DOUBLE) AS line_total
FROM (
  SELECT *, unnest(CASE WHEN line_items IS NULL OR len(line_items) = 0 THEN [NULL] ELSE line_items END) AS li
  FROM shop_orders WHERE status IN ('completed', 'processing')
)
"""

STAGE_VIDEO_DAILY_CTE = """
SELECT video_id, CAST(date AS DATE) AS date, coalesce(views, 0) AS views,
       coalesce(estimated_minutes_watched, 0) / 60.0::DOUBLE AS watch_hours,
       coalesce(estimated_revenue, 0)::DOUBLE AS estimated_revenue, coalesce(subscribers_gained, 0) AS subscribers_gained,
       coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments, coalesce(shares, 0) AS shares,
       coalesce(average_view_duration, 0)::DOUBLE AS average_view_duration_seconds,
       coalesce(average_view_percentage, 0)::DOUBLE AS average_view_percentage
FROM video_daily_metrics
QUALIFY row_number() OVER (PARTITION BY video_id, date ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
"""

STAGE_VIDEO_METADATA_CTE = """
SELECT video_id, title, TRY_CAST(publish_date AS DATE) AS publish_date, duration_iso, tags
FROM video_metadata
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY TRY_CAST(publish_date AS DATE) ASC NULLS LAST, _dlt_id) = 1
"""

STAGE_LIST_MEMBERS_CTE = f"""
SELECT id AS member_id, {_norm_sql('email_address')} AS email, status, source AS signup_source,
       timestamp_signup AS subscribed_at, timestamp_opt AS opted_in_at, last_changed AS last_changed_at,
       merge_fields__fname AS first_name, merge_fields__ptype AS personality_type, merge_fields__pdaurl AS pda_url,
       stats__avg_open_rate AS avg_open_rate, stats__avg_click_rate AS avg_click_rate
FROM list_members
QUALIFY row_number() OVER (
  PARTITION BY {_norm_sql('email_address')} ORDER BY last_changed DESC NULLS LAST, _dlt_load_id DESC, _dlt_id DESC) = 1
"""

STAGE_PAGE_VIEWS_CTE = """
SELECT try_strptime(event_date, '%Y%m%d')::DATE AS date,
       list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
       list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium,
       list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source
FROM web_events WHERE event_name = 'page_view'
"""

STAGE_BLOG_POSTS_CTE = """
SELECT id AS post_id, slug, title__rendered AS title, date AS published_at, modified AS modified_at, status, link AS url
FROM blog_posts WHERE status = 'publish'
"""

STAGE_EMAIL_ACTIVITY_CTE = f"""
SELECT {_norm_sql('email_address')} AS email, campaign_id, a.action AS action, a.timestamp AS actioned_at, a.url AS url
FROM (SELECT *, unnest(activity) AS a FROM email_activity)
"""

STAGE_EMAIL_CAMPAIGNS_CTE = """
SELECT id AS campaign_id, status, emails_sent, send_time AS sent_at, settings__title AS title,
       settings__subject_line AS subject_line, report_summary__opens AS opens,
       report_summary__unique_opens AS unique_opens, report_summary__clicks AS clicks,
       report_summary__subscriber_clicks AS subscriber_clicks, report_summary__open_rate__v_double AS open_rate,
       report_summary__click_rate__v_double AS click_rate
FROM email_campaigns WHERE status = 'sent'
"""

STAGE_PODCAST_EPISODES_CTE = """
SELECT id AS episode_id, name AS title, description, release_date, duration_ms / 60000.0::DOUBLE AS duration_minutes,
       CASE show_id WHEN '4kQm9ZpXw2LrT7vBn3sHcY' THEN 'evening_depths' WHEN '7aJd2NqVf8GtK1xPzR5wEo' THEN 'inner_workroom' END
         AS podcast,
       external_urls.spotify AS spotify_url
FROM podcast_episodes WHERE show_id IN ('4kQm9ZpXw2LrT7vBn3sHcY', '7aJd2NqVf8GtK1xPzR5wEo')
"""


def with_ctes(ctes: dict[str, str], final: str) -> str:
    """``WITH name AS (body), ... final``."""
    body = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {body}\n{final}"


STAGE_FORM_SUBMISSIONS_SQL = STAGE_FORM_SUBMISSIONS_CTE
STAGE_PAID_CHARGES_SQL = STAGE_PAID_CHARGES_CTE
STAGE_SHOP_ORDER_LINES_SQL = STAGE_SHOP_ORDER_LINES_CTE
STAGE_VIDEO_DAILY_SQL = STAGE_VIDEO_DAILY_CTE
STAGE_VIDEO_METADATA_SQL = STAGE_VIDEO_METADATA_CTE
STAGE_LIST_MEMBERS_SQL = STAGE_LIST_MEMBERS_CTE
STAGE_PAGE_VIEWS_SQL = STAGE_PAGE_VIEWS_CTE
STAGE_BLOG_POSTS_SQL = STAGE_BLOG_POSTS_CTE
STAGE_EMAIL_ACTIVITY_SQL = STAGE_EMAIL_ACTIVITY_CTE
STAGE_EMAIL_CAMPAIGNS_SQL = STAGE_EMAIL_CAMPAIGNS_CTE
STAGE_PODCAST_EPISODES_SQL = STAGE_PODCAST_EPISODES_CTE
STAGE_VIDEO_PLAYLISTS_SQL = "SELECT video_id, playlist_id, playlist_title FROM video_playlists"

STAGE_CHANNEL_DAILY_SQL = """
SELECT CAST(date AS DATE) AS date, coalesce(views, 0) AS views, coalesce(estimated_minutes_watched, 0) / 60.0::DOUBLE AS watch_hours,
       coalesce(subscribers_gained, 0) AS subscribers_gained, coalesce(subscribers_lost, 0) AS subscribers_lost,
       coalesce(subscribers_gained, 0) - coalesce(subscribers_lost, 0) AS subscribers_net,
       coalesce(estimated_revenue, 0)::DOUBLE AS estimated_revenue,
       coalesce(likes, 0) AS likes, coalesce(comments, 0) AS comments, coalesce(shares, 0) AS shares
FROM channel_daily_metrics
QUALIFY row_number() OVER (PARTITION BY date ORDER BY _dlt_load_id DESC, _dlt_id DESC) = 1
"""
