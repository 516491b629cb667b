"""Audience marts: customer profile, identity map, campaigns and engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import normalize_email
from tessera.plans.staging import (
    STAGE_EMAIL_ACTIVITY_CTE,
    STAGE_EMAIL_CAMPAIGNS_CTE,
    STAGE_FORM_SUBMISSIONS_CTE,
    STAGE_LIST_MEMBERS_CTE,
    STAGE_PAID_CHARGES_CTE,
    STAGE_SHOP_ORDER_LINES_CTE,
    WS_CHARS,
    with_ctes,
)


def customer_profile(members: DataFrame, submissions: DataFrame, order_lines: DataFrame, charges: DataFrame) -> DataFrame:
    """One row per list member with assessment, shop and payment summaries.

    Each source is reduced to one row per email before joining (partial
    aggregation keeps a hot address cheap), then left-joined to the member
    spine on the same key. NULL emails never match; members without
    activity get NULL summaries; buyers who are not members are absent.
    """
    latest = F.struct(
        F.col("submitted_at"),
        F.col("submission_id"),
        F.col("first_name"),
        F.col("clarity_e"),
        F.col("clarity_s"),
        F.col("clarity_t"),
        F.col("clarity_j"),
    )
    subs = submissions.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.to_date(F.min("submitted_at")).alias("first_submission_date"),
        F.count(F.lit(1)).alias("submission_count"),
        F.max(latest).alias("_latest"),
    )
    subs = subs.select(
        "email",
        "first_submission_date",
        "submission_count",
        F.col("_latest.first_name").alias("first_name"),
        F.col("_latest.clarity_e").alias("latest_clarity_e"),
        F.col("_latest.clarity_s").alias("latest_clarity_s"),
        F.col("_latest.clarity_t").alias("latest_clarity_t"),
        F.col("_latest.clarity_j").alias("latest_clarity_j"),
    )
    shop = order_lines.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.sum("line_total").alias("total_wc_spend"),
        F.to_date(F.min("created_at")).alias("first_purchase_date"),
        F.count_distinct("order_id").alias("purchase_count"),
    )
    paid = charges.where(F.col("email").isNotNull()).groupBy("email").agg(F.sum("amount").alias("total_stripe_spend"))
    spine = members.select(
        "email",
        "personality_type",
        "pda_url",
        F.col("status").alias("mailchimp_status"),
        "signup_source",
        "subscribed_at",
        "opted_in_at",
        "avg_open_rate",
        "avg_click_rate",
    )
    out = spine.join(subs, "email", "left").join(shop, "email", "left").join(paid, "email", "left")
    return out.select(
        "email",
        "personality_type",
        "pda_url",
        "mailchimp_status",
        "signup_source",
        "subscribed_at",
        "opted_in_at",
        "avg_open_rate",
        "avg_click_rate",
        "first_submission_date",
        "submission_count",
        "first_name",
        "latest_clarity_e",
        "latest_clarity_s",
        "latest_clarity_t",
        "latest_clarity_j",
        "total_wc_spend",
        "first_purchase_date",
        "purchase_count",
        "total_stripe_spend",
    )


def campaign_click_urls(activity: DataFrame) -> DataFrame:
    """Clicks per campaign and URL: click rows, unique clickers, first and last click.

    NULL URLs are one group; NULL emails are not counted as clickers.
    """
    clicks = activity.where(F.col("action") == "click")
    return clicks.groupBy("campaign_id", "url").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_distinct("email").alias("unique_clickers"),
        F.min("actioned_at").alias("first_click_at"),
        F.max("actioned_at").alias("last_click_at"),
    )


def subscriber_engagement(activity_records: DataFrame, actions: DataFrame, members: DataFrame) -> DataFrame:
    """Per recipient email: campaigns received, opened and clicked, and actions.

    ``activity_records`` are the raw activity records (one per campaign and
    recipient, actions nested); ``actions`` the staged one-row-per-action
    table; ``members`` the staged list. Emails are normalised; NULL and
    empty ones are skipped. ``on_list`` tells whether the address is a
    current list member.
    """
    received = (
        activity_records.select(normalize_email("email_address").alias("email"), "campaign_id")
        .where(F.col("email").isNotNull() & (F.col("email") != ""))
        .groupBy("email")
        .agg(F.count_distinct("campaign_id").alias("campaigns_received"))
    )
    acted = actions.where(F.col("email").isNotNull() & (F.col("email") != "")).groupBy("email").agg(
        F.count_distinct(F.when(F.col("action") == "open", F.col("campaign_id"))).alias("campaigns_opened"),
        F.count_distinct(F.when(F.col("action") == "click", F.col("campaign_id"))).alias("campaigns_clicked"),
        F.count(F.when(F.col("action") == "open", 1)).alias("opens"),
        F.count(F.when(F.col("action") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("action") == "bounce", 1)).alias("bounces"),
        F.max("actioned_at").alias("last_action_at"),
    )
    listed = members.where(F.col("email").isNotNull()).select("email", F.lit(True).alias("_listed"))
    out = received.join(acted, "email", "left").join(listed, "email", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "email",
        "campaigns_received",
        F.coalesce("campaigns_opened", zero).alias("campaigns_opened"),
        F.coalesce("campaigns_clicked", zero).alias("campaigns_clicked"),
        F.coalesce("opens", zero).alias("opens"),
        F.coalesce("clicks", zero).alias("clicks"),
        F.coalesce("bounces", zero).alias("bounces"),
        "last_action_at",
        F.coalesce("_listed", F.lit(False)).alias("on_list"),
    )


IDENTITY_SOURCES = ("in_list", "in_forms", "in_shop", "in_payments", "in_activity")


def unified_identity(
    list_emails: DataFrame, form_emails: DataFrame, shop_emails: DataFrame, payment_emails: DataFrame, activity_emails: DataFrame
) -> DataFrame:
    """One row per normalised email with the sources it appears in.

    Each input has one column ``email`` (raw). Emails are normalised, NULL
    and empty ones skipped; duplicates collapse in a map-side partial
    aggregate before the shuffle.
    """
    frames = zip(IDENTITY_SOURCES, (list_emails, form_emails, shop_emails, payment_emails, activity_emails))
    tagged = None
    for flag, frame in frames:
        part = frame.select(normalize_email("email").alias("email"), F.lit(flag).alias("_src"))
        tagged = part if tagged is None else tagged.unionByName(part)
    tagged = tagged.where(F.col("email").isNotNull() & (F.col("email") != ""))
    agg = tagged.groupBy("email").agg(
        *[F.max((F.col("_src") == flag).cast("int")).cast("boolean").alias(flag) for flag in IDENTITY_SOURCES]
    )
    sources = sum((F.col(f).cast("int") for f in IDENTITY_SOURCES[1:]), F.col(IDENTITY_SOURCES[0]).cast("int"))
    return agg.select("email", *IDENTITY_SOURCES, sources.cast("int").alias("sources"))


def campaign_dim(campaigns: DataFrame) -> DataFrame:
    """Sent campaigns with reach and rates."""
    return campaigns.select("campaign_id", "title", "subject_line", "sent_at", "emails_sent", "open_rate", "click_rate")


def campaign_rates_with_fallback(raw_campaigns: DataFrame) -> DataFrame:
    """Sent campaigns with rates from whichever typed column the value arrived in."""
    sent = raw_campaigns.where(F.col("status") == "sent")

    def rate(name: str):
        return F.coalesce(
            F.col(f"report_summary__{name}__v_double"), F.col(f"report_summary__{name}").cast("double")
        )

    return sent.select(F.col("id").alias("campaign_id"), rate("open_rate").alias("open_rate"), rate("click_rate").alias("click_rate"))


def campaign_engagement(activity: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per sent campaign with activity: action counts and unique openers and clickers."""
    per = activity.groupBy("campaign_id").agg(
        F.count(F.when(F.col("action") == "open", 1)).alias("opens"),
        F.count(F.when(F.col("action") == "click", 1)).alias("clicks"),
        F.count(F.when(F.col("action") == "bounce", 1)).alias("bounces"),
        F.count_distinct(F.when(F.col("action") == "open", F.col("email"))).alias("unique_openers"),
        F.count_distinct(F.when(F.col("action") == "click", F.col("email"))).alias("unique_clickers"),
    )
    joined = per.join(campaigns.select("campaign_id", "emails_sent"), "campaign_id", "inner")
    return joined.select(
        "campaign_id",
        "emails_sent",
        "opens",
        "clicks",
        "bounces",
        "unique_openers",
        "unique_clickers",
        F.when(F.col("unique_openers") > 0, F.col("unique_clickers") / F.col("unique_openers")).alias("click_to_open"),
    )


# Reference SQL (DuckDB) over the raw tables.
CUSTOMER_PROFILE_SQL = with_ctes(
    {
        "members": STAGE_LIST_MEMBERS_CTE,
        "stg_form": STAGE_FORM_SUBMISSIONS_CTE,
        "stg_lines": STAGE_SHOP_ORDER_LINES_CTE,
        "stg_charges": STAGE_PAID_CHARGES_CTE,
        "subs": """SELECT email, CAST(min(submitted_at) AS DATE) AS first_submission_date, count(*) AS submission_count
                   FROM stg_form WHERE email IS NOT NULL GROUP BY email""",
        "latest": """SELECT email, first_name, clarity_e, clarity_s, clarity_t, clarity_j FROM stg_form
                     WHERE email IS NOT NULL
                     QUALIFY row_number() OVER (PARTITION BY email ORDER BY submitted_at DESC, submission_id DESC) = 1""",
        "shop": """SELECT email, sum(line_total) AS total_wc_spend, CAST(min(created_at) AS DATE) AS first_purchase_date,
                          count(DISTINCT order_id) AS purchase_count FROM stg_lines WHERE email IS NOT NULL GROUP BY email""",
        "paid": "SELECT email, sum(amount) AS total_stripe_spend FROM stg_charges WHERE email IS NOT NULL GROUP BY email",
    },
    """SELECT m.email, m.personality_type, m.pda_url, m.status AS mailchimp_status, m.signup_source, m.subscribed_at,
              m.opted_in_at, m.avg_open_rate, m.avg_click_rate, s.first_submission_date, s.submission_count,
              l.first_name, l.clarity_e AS latest_clarity_e, l.clarity_s AS latest_clarity_s,
              l.clarity_t AS latest_clarity_t, l.clarity_j AS latest_clarity_j, sh.total_wc_spend,
              sh.first_purchase_date, sh.purchase_count, p.total_stripe_spend
       FROM members m LEFT JOIN subs s ON m.email = s.email LEFT JOIN latest l ON m.email = l.email
       LEFT JOIN shop sh ON m.email = sh.email LEFT JOIN paid p ON m.email = p.email""",
)


def _norm(expr: str) -> str:
    return f"lower(trim({expr}, {WS_CHARS}))"


UNIFIED_IDENTITY_SQL = f"""
WITH e AS (
  SELECT {_norm('email_address')} AS email, 'list' AS src FROM list_members
  UNION ALL SELECT {_norm('answers___65__answer')}, 'forms' FROM form_submissions
  UNION ALL SELECT {_norm('billing.email')}, 'shop' FROM shop_orders
  UNION ALL SELECT {_norm('customer.email')}, 'payments' FROM payment_charges
  UNION ALL SELECT {_norm('email_address')}, 'activity' FROM email_activity)
SELECT email, bool_or(src = 'list') AS in_list, bool_or(src = 'forms') AS in_forms, bool_or(src = 'shop') AS in_shop,
       bool_or(src = 'payments') AS in_payments, bool_or(src = 'activity') AS in_activity,
       CAST(count(DISTINCT src) AS INTEGER) AS sources
FROM e WHERE email IS NOT NULL AND email <> '' GROUP BY email
"""

CAMPAIGN_DIM_SQL = with_ctes(
    {"c": STAGE_EMAIL_CAMPAIGNS_CTE},
    "SELECT campaign_id, title, subject_line, sent_at, emails_sent, open_rate, click_rate FROM c",
)
CAMPAIGN_RATES_WITH_FALLBACK_SQL = """
SELECT id AS campaign_id, coalesce(report_summary__open_rate__v_double, report_summary__open_rate::DOUBLE) AS open_rate,
       coalesce(report_summary__click_rate__v_double, report_summary__click_rate::DOUBLE) AS click_rate
FROM email_campaigns WHERE status = 'sent'
"""
CAMPAIGN_ENGAGEMENT_SQL = with_ctes(
    {"a": STAGE_EMAIL_ACTIVITY_CTE, "c": STAGE_EMAIL_CAMPAIGNS_CTE},
    """SELECT a.campaign_id, any_value(c.emails_sent) AS emails_sent,
              count(*) FILTER (WHERE action = 'open') AS opens, count(*) FILTER (WHERE action = 'click') AS clicks,
              count(*) FILTER (WHERE action = 'bounce') AS bounces,
              count(DISTINCT email) FILTER (WHERE action = 'open') AS unique_openers,
              count(DISTINCT email) FILTER (WHERE action = 'click') AS unique_clickers,
              CASE WHEN count(DISTINCT email) FILTER (WHERE action = 'open') > 0
                   THEN count(DISTINCT email) FILTER (WHERE action = 'click')
                        / count(DISTINCT email) FILTER (WHERE action = 'open') END AS click_to_open
       FROM a JOIN c USING (campaign_id) GROUP BY a.campaign_id""",
)

CAMPAIGN_CLICK_URLS_SQL = with_ctes(
    {"a": STAGE_EMAIL_ACTIVITY_CTE},
    """SELECT campaign_id, url, count(*) AS clicks, count(DISTINCT email) AS unique_clickers,
              min(actioned_at) AS first_click_at, max(actioned_at) AS last_click_at
       FROM a WHERE action = 'click' GROUP BY campaign_id, url""",
)

SUBSCRIBER_ENGAGEMENT_SQL = with_ctes(
    {"a": STAGE_EMAIL_ACTIVITY_CTE, "members": STAGE_LIST_MEMBERS_CTE},
    f"""SELECT r.email, r.campaigns_received,
              coalesce(x.campaigns_opened, 0) AS campaigns_opened, coalesce(x.campaigns_clicked, 0) AS campaigns_clicked,
              coalesce(x.opens, 0) AS opens, coalesce(x.clicks, 0) AS clicks, coalesce(x.bounces, 0) AS bounces,
              x.last_action_at, r.email IN (SELECT email FROM members WHERE email IS NOT NULL) AS on_list
       FROM (SELECT {_norm('email_address')} AS email, count(DISTINCT campaign_id) AS campaigns_received
             FROM email_activity GROUP BY 1) r
       LEFT JOIN (SELECT email, count(DISTINCT campaign_id) FILTER (WHERE action = 'open') AS campaigns_opened,
                         count(DISTINCT campaign_id) FILTER (WHERE action = 'click') AS campaigns_clicked,
                         count(*) FILTER (WHERE action = 'open') AS opens,
                         count(*) FILTER (WHERE action = 'click') AS clicks,
                         count(*) FILTER (WHERE action = 'bounce') AS bounces, max(actioned_at) AS last_action_at
                  FROM a GROUP BY email) x ON r.email = x.email
       WHERE r.email IS NOT NULL AND r.email <> ''""",
)
