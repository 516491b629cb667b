"""Web traffic marts: visitor sessions and daily visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import sessionize

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def web_sessions(events: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Sessions per visitor with an inactivity gap; exact repeated rows count once.

    Sessionisation is bucketed by hour so a crawler holding a large share of
    events is spread over many tasks; repeats are removed inside the same
    (visitor, hour) partitioning, and so are the events of a session summed up
    before the hours are put together.
    """
    def continues(prev, cur):
        # A gap of exactly ``gap_micros`` continues the session.
        return (cur - prev) <= F.lit(gap_micros)

    # Exact repeats are found on a narrow projection: the parameter list is
    # replaced by a 96-bit fingerprint (two independent hashes), so the
    # shuffle does not carry long URLs. Two events would also need the same
    # visitor, microsecond, name and date to be confused.
    rows = events.where(F.col("user_pseudo_id").isNotNull()).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        "event_date",
        F.xxhash64("event_params").alias("_params_a"),
        F.hash("event_params").alias("_params_b"),
        F.size("event_params").alias("_params"),  # hashes take no list for an empty one
    )
    numbered = sessionize(
        rows,
        ["user_pseudo_id"],
        "event_timestamp",
        continues,
        bucket=lambda t: (t / F.lit(3_600_000_000)).cast("long"),
        distinct_rows=True,
        totals=[
            F.max("event_timestamp").alias("last_timestamp"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("event_name") == "page_view", 1)).alias("page_views"),
        ],
    )
    return numbered.groupBy("user_pseudo_id", "session_number").agg(
        F.timestamp_micros(F.min("event_timestamp")).alias("session_start"),
        F.timestamp_micros(F.max("last_timestamp")).alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("page_views").alias("page_views"),
    )


def approx_daily_visitors(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct visitors (HyperLogLog++) and exact page views per day."""
    return events.groupBy(F.try_to_date("event_date", "yyyyMMdd").alias("date")).agg(
        F.approx_count_distinct("user_pseudo_id", rsd).alias("visitors"),
        F.count(F.when(F.col("event_name") == "page_view", 1)).alias("page_views"),
    )


# Reference SQL (DuckDB) over the raw tables: one window per visitor.
WEB_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM web_events WHERE user_pseudo_id IS NOT NULL),
g AS (SELECT *, event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp) AS gap
      FROM d),
n AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_pseudo_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS session_number
      FROM g)
SELECT user_pseudo_id, CAST(session_number AS INTEGER) AS session_number,
       make_timestamp(min(event_timestamp)) AS session_start, make_timestamp(max(event_timestamp)) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE event_name = 'page_view') AS page_views
FROM n GROUP BY user_pseudo_id, session_number
"""
