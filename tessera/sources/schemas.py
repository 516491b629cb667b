"""Declared record schemas of the landed API feeds (one record of each page).

Declaring them keeps column types stable between loads and spares Spark a
schema-inference pass over the JSON.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

FEED_SCHEMAS_DDL = {
    "payment_charges": (
        "id string, payment_intent string, payment_method string, customer struct<id:string,email:string>, "
        "amount bigint, amount_captured bigint, amount_refunded bigint, currency string, status string, "
        "paid boolean, refunded boolean, disputed boolean, captured boolean, created bigint, description string, "
        "invoice string, metadata struct<order_id:string,vendor:string>, "
        "payment_method_details struct<type:string,card:struct<brand:string,country:string,last4:string>>"
    ),
    "shop_orders": (
        "id bigint, status string, total string, currency_symbol string, payment_method string, "
        "payment_method_title string, transaction_id string, "
        "billing struct<first_name:string,last_name:string,email:string,country:string>, "
        "date_created timestamp_ntz, date_paid timestamp_ntz, "
        "line_items array<struct<id:bigint,name:string,product_id:bigint,quantity:bigint,total:string>>"
    ),
    "blog_posts": (
        "id bigint, slug string, title__rendered string, status string, link string, date timestamp_ntz, "
        "modified timestamp_ntz"
    ),
    "form_submissions": (
        "id string, form string, created_at timestamp_ntz, answers___65__answer string, "
        "answers___64__answer__first string, answers___64__answer__last string, answers___101__answer string, "
        "answers___157__answer string, answers___158__answer string"
    ),
    "podcast_episodes": (
        "id string, show_id string, name string, description string, release_date string, duration_ms bigint, "
        "external_urls struct<spotify:string>"
    ),
    "list_members": (
        "id string, email_address string, status string, source string, merge_fields__fname string, "
        "merge_fields__ptype string, merge_fields__pdaurl string, timestamp_signup timestamp_ntz, "
        "timestamp_opt timestamp_ntz, last_changed timestamp_ntz, stats__avg_open_rate double, "
        "stats__avg_click_rate double"
    ),
    "email_campaigns": (
        "id string, status string, send_time timestamp_ntz, settings__title string, settings__subject_line string, "
        "emails_sent bigint, report_summary__opens bigint, report_summary__unique_opens bigint, "
        "report_summary__clicks bigint, report_summary__subscriber_clicks bigint, report_summary__open_rate bigint, "
        "report_summary__open_rate__v_double double, report_summary__click_rate bigint, "
        "report_summary__click_rate__v_double double"
    ),
    "email_activity": (
        "campaign_id string, email_id string, email_address string, "
        "activity array<struct<action:string,timestamp:timestamp_ntz,url:string>>"
    ),
}

# Field of the response page that lists the records (None: the page is the list),
# and the record fields that identify a record within a load.
FEED_LAYOUT = {
    "payment_charges": ("data", ["id"]),
    "shop_orders": (None, ["id"]),
    "blog_posts": (None, ["id"]),
    "form_submissions": ("content", ["id"]),
    "podcast_episodes": ("items", ["id"]),
    "list_members": ("members", ["id", "last_changed"]),
    "email_campaigns": ("campaigns", ["id"]),
    "email_activity": ("emails", ["campaign_id", "email_id"]),
}


def feed_schema(name: str) -> StructType:
    return StructType.fromDDL(FEED_SCHEMAS_DDL[name])
