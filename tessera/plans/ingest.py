"""Ingest landed API pages into raw tables with load ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.landed import (
    CHANNEL_REPORT_LAYOUT,
    VIDEO_REPORT_LAYOUT,
    decode_report_rows,
    fit_records,
    read_pages,
    read_report_rows,
    stamp_load,
)
from tessera.sources.schemas import FEED_LAYOUT, feed_schema


def ingest_feed(
    spark: SparkSession,
    path: str,
    feed: str,
    load_id: str,
    constants: dict[str, str] | None = None,
    created_since: int | None = None,
) -> DataFrame:
    """Raw table of one feed from its landed pages, stamped with the load id.

    ``constants`` adds fixed columns, such as the show id of a podcast feed
    whose pages do not carry it. ``created_since`` keeps payment records
    created at or after that epoch second, as the payments loader asks the
    API for. Values of another type than declared are kept in columns beside theirs.
    """
    list_field, key_cols = FEED_LAYOUT[feed]
    status = "responseCode" if feed == "form_submissions" else None
    schema = feed_schema(feed)
    as_read = StructType([StructField(name, StringType()) for name in schema.names])
    records = fit_records(read_pages(spark, path, as_read, list_field, status_field=status), schema)
    for name, value in (constants or {}).items():
        records = records.withColumn(name, F.lit(value))
    if created_since is not None:
        records = records.where(F.col("created") >= F.lit(created_since))
    return stamp_load(records, load_id, key_cols)


def ingest_landed_feeds(spark: SparkSession, landed_root: str, load_id: str, feeds=tuple(FEED_LAYOUT)) -> dict[str, DataFrame]:
    """Raw tables of every feed landed under ``<landed_root>/<feed>/``."""
    return {feed: ingest_feed(spark, f"{landed_root}/{feed}", feed, load_id) for feed in feeds}


def ingest_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and load id per ingested table (one union of aggregates)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.max("_dlt_load_id").alias("load_id")).select(
            F.lit(name).alias("table_name"), "rows", "load_id"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_video_reports(spark: SparkSession, path: str, load_id: str) -> DataFrame:
    """Typed video-day rows from landed video report pages."""
    rows = decode_report_rows(read_report_rows(spark, path), VIDEO_REPORT_LAYOUT)
    return stamp_load(rows, load_id, ["date", "video_id"])


def ingest_channel_reports(spark: SparkSession, path: str, load_id: str) -> DataFrame:
    """Typed channel-day rows (with net subscribers) from landed channel report pages."""
    rows = decode_report_rows(read_report_rows(spark, path), CHANNEL_REPORT_LAYOUT)
    return stamp_load(rows, load_id, ["date"])
