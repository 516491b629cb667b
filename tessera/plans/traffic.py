"""Daily refresh of web traffic by source and medium, from dated shards of the analytics export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import param_value
from tessera.sources.dated import read_target, replace_dates
from tessera.sources.raw import read_shards, shard_dates

COLUMNS = ["date", "source", "medium", "page_views", "visitors"]


def traffic_by_source(events: DataFrame) -> DataFrame:
    """Page views and distinct visitors per shard date, source and medium, as given; NULL is a value of its own."""
    views = events.where(F.col("event_name") == "page_view").select(
        F.col("shard_date").alias("date"), param_value("event_params", "source").alias("source"),
        param_value("event_params", "medium").alias("medium"), "user_pseudo_id",
    )
    # Per visitor first: a hot source is then counted from partial sums, not from all its rows in one task.
    by_visitor = views.groupBy("date", "source", "medium", "user_pseudo_id").agg(F.count("*").alias("views"))
    return by_visitor.groupBy("date", "source", "medium").agg(F.sum("views").alias("page_views"), F.count("user_pseudo_id").alias("visitors"))


def refresh_traffic(spark: SparkSession, shards: str, target: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Replace the days from ``first`` to ``last`` in the stored table with what their shards hold now.

    Shards are chosen by the date in their name, so others aren't opened. Days without a shard
    stay as stored. Returns the whole table after the refresh.
    """
    wanted = {day: path for day, path in shard_dates(spark, shards).items() if (first or day) <= day <= (last or day)}
    if wanted:
        replace_dates(spark, target, traffic_by_source(read_shards(spark, list(wanted.values()))), list(wanted))
    return read_target(spark, target, COLUMNS)


# Reference SQL (DuckDB): the table after any refresh equals one built from all shards.
REFRESH_TRAFFIC_BY_SOURCE_SQL = """
SELECT day AS date, source, medium, count(*) AS page_views, count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT CAST(try_strptime(event_date, '%Y%m%d') AS DATE) AS day, user_pseudo_id,
             list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS source,
             list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS medium
      FROM web_events WHERE event_name = 'page_view')
WHERE day IS NOT NULL GROUP BY ALL
"""
