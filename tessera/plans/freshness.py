"""Freshness report: when each raw table was last loaded, from its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import RAW_TABLES, RawTables

SCHEMA = "table_name string, last_loaded_at timestamp, loads bigint, state string"


def load_id_time(load_id) -> F.Column:
    """Timestamp of a load id written as epoch seconds with a fraction."""
    micros = (load_id.try_cast("decimal(24,6)") * F.lit(1_000_000)).cast("long")
    return F.timestamp_micros(micros)


def _one(name: str, df: DataFrame) -> DataFrame:
    if "_dlt_load_id" in df.columns:
        agg = df.agg(
            F.max("_dlt_load_id").alias("_max"),
            F.count_distinct("_dlt_load_id").alias("loads"),
            F.count(F.lit(1)).alias("_rows"),
        )
        last = load_id_time(F.col("_max"))
        loads = F.col("loads")
    elif "event_timestamp" in df.columns:
        agg = df.agg(F.max("event_timestamp").alias("_max"), F.count(F.lit(1)).alias("_rows"))
        last = F.timestamp_micros(F.col("_max"))
        loads = F.lit(None).cast("long")
    else:
        agg = df.agg(F.count(F.lit(1)).alias("_rows"))
        last = F.lit(None).cast("timestamp")
        loads = F.lit(None).cast("long")
    empty = F.col("_rows") == 0
    return agg.select(
        F.lit(name).alias("table_name"),
        F.when(~empty, last).alias("last_loaded_at"),
        F.when(~empty, loads).cast("long").alias("loads"),
        F.when(empty, F.lit("no rows")).otherwise(F.lit("ok")).alias("state"),
    )


def freshness_report(spark: SparkSession, raw: RawTables, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Latest load time, number of loads and state per raw table.

    A table that cannot be opened is reported as ``unreadable`` instead of
    failing the report.
    """
    parts = []
    for name in tables:
        try:
            df = raw.table(name)
            df.schema  # opening the table lists its files and reads the footer
        except Exception as exc:
            reason = f"unreadable ({type(exc).__name__})"
            parts.append(spark.createDataFrame([(name, None, None, reason)], SCHEMA))
            continue
        parts.append(_one(name, df))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _freshness_sql(name: str) -> str:
    if name == "web_events":
        return (
            "SELECT 'web_events' AS table_name, make_timestamp(max(event_timestamp)) AS last_loaded_at, "
            "CAST(NULL AS BIGINT) AS loads, CASE WHEN count(*) = 0 THEN 'no rows' ELSE 'ok' END AS state FROM web_events"
        )
    return (
        f"SELECT '{name}', CASE WHEN count(*) > 0 THEN make_timestamp(CAST(CAST(max(_dlt_load_id) AS DECIMAL(24, 6)) "
        f"* 1000000 AS BIGINT)) END, CASE WHEN count(*) > 0 THEN count(DISTINCT _dlt_load_id) END, "
        f"CASE WHEN count(*) = 0 THEN 'no rows' ELSE 'ok' END FROM {name}"
    )


# Reference SQL (DuckDB): one aggregate per raw table.
FRESHNESS_REPORT_SQL = "\nUNION ALL\n".join(_freshness_sql(n) for n in RAW_TABLES)
