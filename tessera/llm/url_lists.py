"""Judge captured URLs by the block lists that were in force when they were fetched.

Dated list entries become validity intervals, and an as-of join finds, for every
capture, the entries of its host and parent domains that were active at fetch time.
Intervals are cut at month borders, so a host with a long history, or with a
large share of all captures, is joined month by month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: str = "url"):
    """Host of a URL in lower case, without user, port or closing dots; null where there is none."""
    host = F.regexp_extract(F.trim(F.col(url).cast("string")), "^(?i)(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    host = F.rtrim(F.lower(host), F.lit("."))
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``category``, ``since`` and ``until`` (null: still listed) of dated list entries.

    ``entries`` has ``domain``, ``category``, ``dated`` (timestamp) and ``listed`` (true: added, false:
    taken off). Each entry holds until the next one of its domain and category. Of entries with
    the same time, taking off wins. Entries without a domain or a date are void.
    """
    known = entries.select(F.lower(F.col("domain").cast("string")).alias("domain"), "category", F.col("dated").cast("timestamp").alias("since"), "listed")
    known = known.where("domain is not null and since is not null")
    known = known.groupBy("domain", "category", "since").agg(F.coalesce(F.min("listed"), F.lit(False)).alias("listed"))
    following = F.lead("since").over(Window.partitionBy("domain", "category").orderBy("since"))
    return known.withColumn("until", following).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: ``page_id``, ``url``, ``fetched_at``, ``blocked``, and the entry that decides.

    The deciding entry is that of the most specific domain, then of the first category by name:
    ``domain``, ``category`` and ``since``, null where nothing was in force.

    A capture without a host or a fetch time isn't blocked. Repeated rows stay apart
    only in number: they are judged alike. Other columns are ignored.
    """
    captures = captures.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("fetched_at").cast("timestamp").alias("fetched_at")
    )
    month = lambda at: (F.year(at) * 12 + F.month(at)).cast("int")
    wanted = captures.select("url", "fetched_at").where("fetched_at is not null").distinct().withColumn("host", host_of()).where("host is not null")
    parts = F.split("host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    asked = wanted.select("url", "fetched_at", month("fetched_at").alias("month"), F.explode(domains).alias("domain"))
    last = F.timestamp_micros(F.lit(captures.agg(F.unix_micros(F.max("fetched_at"))).first()[0]).cast("long"))
    listed = validity_intervals(entries).where(F.col("since") <= last)
    months = F.sequence(month("since"), month(F.least("until", last)))
    listed = listed.select("domain", "category", "since", "until", F.explode(months).alias("month"))
    active = asked.join(listed, ["domain", "month"]).where("fetched_at >= since and (until is null or fetched_at < until)")
    best = F.min_by(F.struct("domain", "category", "since"), F.struct(-F.length("domain"), F.col("category")))
    verdicts = active.groupBy("url", "fetched_at").agg(best.alias("entry"))
    return captures.join(verdicts, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.col("entry").isNotNull().alias("blocked"), "entry.domain", "entry.category", "entry.since"
    )
