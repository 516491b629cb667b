"""Loads from the table of landed API pages: the newest fetch of a feed replaces its table.

A page that isn't one complete JSON object with the feed's record list is set aside whole, and
the load goes on without it. Rejected pages, rejected records and their counts are
stored beside the table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import keep_one
from tessera.plans.load_log import feed_freshness, log_loads, read_load_log
from tessera.plans.loads import latest_batch
from tessera.sources import RawTables, TableStore
from tessera.sources.landed import conform_types, shape_video_metadata


def landed_records(pages: DataFrame, feed: str, list_field: str) -> tuple[DataFrame, DataFrame]:
    """(records of the feed's newest load, its rejected pages).

    A record is a ``record`` variant with the ``page_id`` it came on and its ``place`` in the page's list.
    """
    newest = latest_batch(pages.where(F.col("feed") == feed))
    # The parser stops after the first value. Inside a list, with a 0 after it, text behind the object shows.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]")))
    parts = F.try_variant_get(listed, "$", "array<variant>")
    complete = (F.size(parts) == 2) & (F.try_variant_get(listed, "$[1]", "int") == 0)
    records = F.when(complete, F.try_variant_get(listed, f"$[0].{list_field}", "array<variant>"))
    read = newest.withColumn("records", records)
    rejected = read.where("records is null").drop("records")
    return read.select("page_id", "_dlt_id", F.posexplode("records").alias("place", "record")), rejected


def field(path: str, kind: str = "string") -> Column:
    """A field of a landed record; NULL where it is absent or doesn't fit."""
    return F.try_variant_get("record", f"$.{path}", kind)


def latest_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """One record per key: that on the greatest page, then the last in its list."""
    return keep_one(records, keys, [F.col("page_id").desc(), F.col("place").desc(), F.col("_dlt_id").desc()])


def _video_metadata(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Video metadata rows, and records without an id."""
    records = records.withColumn("id", field("id"))
    snippet = F.struct(*[field(f"snippet.{n}").alias(n) for n in ("title", "publishedAt", "channelTitle", "description")], field("snippet.tags", "array<string>").alias("tags"))
    details = F.struct(field("contentDetails.duration").alias("duration"))
    items = latest_records(records.where("id is not null"), ["id"]).select("id", snippet.alias("snippet"), details.alias("contentDetails"))
    return shape_video_metadata(items), records.where("id is null")


def _email_activity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of recipient activity, and records without a recipient key."""
    records = records.withColumn("campaign_id", field("campaign_id")).withColumn("email_id", field("email_id"))
    keyed = F.coalesce(F.col("email_id") != "", F.lit(False))
    action = lambda a: F.struct(
        F.try_variant_get(a, "$.action", "string").alias("action"),
        F.try_variant_get(a, "$.timestamp", "string").try_cast("timestamp").alias("timestamp"),
        F.try_variant_get(a, "$.url", "string").alias("url"),
    )
    rows = latest_records(records.where(keyed), ["campaign_id", "email_id"]).select(
        "campaign_id", "email_id", field("email_address").alias("email_address"), F.transform(field("activity", "array<variant>"), action).alias("activity")
    )
    return rows, records.where(~keyed)


def _campaigns(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Campaign rows, and records without an id."""
    records = records.withColumn("id", field("id"))
    named = lambda path, kind="string": field(path, kind).alias(path.replace(".", "__"))
    rates = ["report_summary__open_rate", "report_summary__click_rate"]
    rows = latest_records(records.where("id is not null"), ["id"]).select(
        "id", named("status"), field("send_time").try_cast("timestamp").alias("send_time"), named("settings.title"), named("settings.subject_line"),
        named("emails_sent", "bigint"), *[named(f"report_summary.{n}", "bigint") for n in ("opens", "unique_opens", "clicks", "subscriber_clicks")],
        named("report_summary.open_rate"), named("report_summary.click_rate"),
    )
    rows = conform_types(rows, dict.fromkeys(rates, "bigint"))
    plain = [c for c in rows.columns if "__v_" not in c and c not in rates]
    return rows.select(*plain, *[c for r in rates for c in (r, f"{r}__v_double")]), records.where("id is null")


#: Per feed: the list field of its pages, the table it fills, and what makes rows of its records.
FEEDS = {
    "video_metadata": ("items", "video_metadata", _video_metadata),
    "email_activity": ("emails", "email_activity", _email_activity),
    "campaigns": ("campaigns", "email_campaigns", _campaigns),
}


def load_feed(store: TableStore, pages: DataFrame, feed: str) -> DataFrame:
    """Replace a feed's table with the newest load among ``pages``, store what was rejected and log the load."""
    list_field, name, shape = FEEDS[feed]
    records, bad_pages = landed_records(pages, feed, list_field)
    rows, bad_records = shape(records)
    kept_aside = {"pages": bad_pages, "records": bad_records.select("page_id", "place", F.to_json("record").alias("record"))}
    counts = {what: store.publish(df, f"{name}__rejected_{what}").count() for what, df in kept_aside.items()}
    store.write(store.spark.createDataFrame(list(counts.items()), "what string, rejected bigint"), f"{name}__rejected_counts")
    table = store.publish(rows, name)
    load = pages.where(F.col("feed") == feed).groupBy("_dlt_load_id").count().orderBy(F.desc("_dlt_load_id")).first()
    if load:
        log_loads(store, [(feed, load["_dlt_load_id"], load["count"], counts["pages"], table.count())])
    return table


def load_video_metadata(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the video metadata with the newest full fetch; records without an id are rejected."""
    return load_feed(TableStore(spark), RawTables(spark, raw_dir).table("landed_pages"), "video_metadata")


def load_email_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the recipient activity with the newest fetch; records without a recipient key are rejected."""
    return load_feed(TableStore(spark), RawTables(spark, raw_dir).table("landed_pages"), "email_activity")


def load_email_campaigns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the campaigns with the newest fetch; a rate with a fraction goes to its column for decimals."""
    return load_feed(TableStore(spark), RawTables(spark, raw_dir).table("landed_pages"), "campaigns")


def _run_landed_loads(spark: SparkSession, raw_dir: str) -> TableStore:
    """Run all loads of the landed pages, each feed's oldest first."""
    store, pages = TableStore(spark), RawTables(spark, raw_dir).table("landed_pages")
    loads = pages.where(F.col("feed").isin(*FEEDS)).select("feed", "_dlt_load_id").distinct().collect()  # a row per load

    def run(feed: str) -> None:
        for load_id in sorted(r["_dlt_load_id"] for r in loads if r.feed == feed):
            load_feed(store, pages.where(F.col("_dlt_load_id") == load_id), feed)

    with ThreadPoolExecutor(len(FEEDS)) as pool:
        list(pool.map(run, FEEDS))
    return store


def load_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run all loads of the landed pages and return the log that they leave."""
    return read_load_log(_run_landed_loads(spark, raw_dir))


def landed_feed_freshness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Latest load of every landed feed, read from the load log alone."""
    return feed_freshness(read_load_log(_run_landed_loads(spark, raw_dir)))


NEWEST_PAGES_SQL = """
SELECT page_id, CASE WHEN json_valid(body) THEN body END AS body FROM landed_pages
WHERE feed = '{0}' AND _dlt_load_id = (SELECT max(_dlt_load_id) FROM landed_pages WHERE feed = '{0}')
"""
LANDED_RECORDS_SQL = """
SELECT page_id, unnest(range(len(l))) AS place, unnest(l) AS r
FROM (SELECT page_id, CAST(json_extract(body, '$.{1}') AS JSON[]) AS l FROM (""" + NEWEST_PAGES_SQL + """)
      WHERE json_type(body, '$.{1}') = 'ARRAY')
"""

LOAD_VIDEO_METADATA_SQL = f"""
SELECT r->>'$.id' AS video_id, r->>'$.snippet.title' AS title, left(r->>'$.snippet.publishedAt', 10) AS publish_date,
       r->>'$.snippet.channelTitle' AS channel_title, nullif(array_to_string(string_split(r->>'$.snippet.description', '')[:500], ''), '') AS description,
       r->>'$.contentDetails.duration' AS duration_iso, coalesce(array_to_string(CAST(r->'$.snippet.tags' AS VARCHAR[]), ','), '') AS tags
FROM ({LANDED_RECORDS_SQL.format("video_metadata", "items")})
QUALIFY row_number() OVER (PARTITION BY r->>'$.id' ORDER BY page_id DESC, place DESC) = 1
"""

LOAD_EMAIL_ACTIVITY_SQL = """
SELECT r->>'$.campaign_id' AS campaign_id, r->>'$.email_id' AS email_id, r->>'$.email_address' AS email_address,
       [{'action': a.action, 'timestamp': CAST(a.timestamp AS TIMESTAMPTZ), 'url': a.url}
        for a in json_transform(r->'$.activity', '[{"action": "VARCHAR", "timestamp": "VARCHAR", "url": "VARCHAR"}]')] AS activity
FROM (""" + LANDED_RECORDS_SQL.format("email_activity", "emails") + """) WHERE coalesce(r->>'$.email_id', '') <> ''
QUALIFY row_number() OVER (PARTITION BY r->>'$.campaign_id', r->>'$.email_id' ORDER BY page_id DESC, place DESC) = 1
"""

LOAD_EMAIL_CAMPAIGNS_SQL = f"""
SELECT r->>'$.id' AS id, r->>'$.status' AS status, CAST(nullif(r->>'$.send_time', '') AS TIMESTAMPTZ) AS send_time,
       r->>'$.settings.title' AS settings__title, r->>'$.settings.subject_line' AS settings__subject_line,
       CAST(r->>'$.emails_sent' AS BIGINT) AS emails_sent, CAST(r->>'$.report_summary.opens' AS BIGINT) AS report_summary__opens,
       CAST(r->>'$.report_summary.unique_opens' AS BIGINT) AS report_summary__unique_opens,
       CAST(r->>'$.report_summary.clicks' AS BIGINT) AS report_summary__clicks,
       CAST(r->>'$.report_summary.subscriber_clicks' AS BIGINT) AS report_summary__subscriber_clicks,
       CASE WHEN o = floor(o) THEN CAST(o AS BIGINT) END AS report_summary__open_rate, CASE WHEN o <> floor(o) THEN o END AS report_summary__open_rate__v_double,
       CASE WHEN c = floor(c) THEN CAST(c AS BIGINT) END AS report_summary__click_rate, CASE WHEN c <> floor(c) THEN c END AS report_summary__click_rate__v_double
FROM (SELECT *, CAST(r->>'$.report_summary.open_rate' AS DOUBLE) AS o, CAST(r->>'$.report_summary.click_rate' AS DOUBLE) AS c
      FROM ({LANDED_RECORDS_SQL.format("campaigns", "campaigns")}))
QUALIFY row_number() OVER (PARTITION BY r->>'$.id' ORDER BY page_id DESC, place DESC) = 1
"""

LOAD_LOG_SQL = """
WITH read AS (
  SELECT feed, _dlt_load_id AS load_id, page_id,
         CASE WHEN json_type(json, '$.' || list) = 'ARRAY' THEN CAST(json_extract(json, '$.' || list) AS JSON[]) END AS records
  FROM (SELECT *, CASE feed WHEN 'video_metadata' THEN 'items' WHEN 'email_activity' THEN 'emails' ELSE 'campaigns' END AS list,
               CASE WHEN json_valid(body) THEN body END AS json
        FROM landed_pages WHERE feed IN ('video_metadata', 'email_activity', 'campaigns'))),
found AS (
  SELECT feed, load_id, count(DISTINCT CASE WHEN feed <> 'email_activity' THEN r->>'$.id'
    WHEN coalesce(r->>'$.email_id', '') <> '' THEN concat(r->>'$.campaign_id', '|', r->>'$.email_id') END) AS rows
  FROM (SELECT feed, load_id, unnest(records) AS r FROM read) GROUP BY ALL)
SELECT feed, load_id, make_timestamp(CAST(CAST(load_id AS DECIMAL(24, 6)) * 1000000 AS BIGINT)) AS loaded_at, count(*) AS pages,
       count(*) FILTER (records IS NULL) AS rejected_pages, coalesce(any_value(rows), 0) AS rows,
       CASE WHEN count(*) = count(*) FILTER (records IS NULL) THEN 'unreadable' WHEN coalesce(any_value(rows), 0) = 0 THEN 'no rows' ELSE 'ok' END AS status
FROM read LEFT JOIN found USING (feed, load_id) GROUP BY feed, load_id
"""
