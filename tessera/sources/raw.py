"""Access to the raw tables that the loaders land, one folder per run."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw tables of the business, as landed by the loaders.
RAW_TABLES = (
    "web_events",
    "video_daily_metrics",
    "video_metadata",
    "video_playlists",
    "list_members",
    "email_campaigns",
    "email_activity",
    "form_submissions",
    "payment_charges",
    "shop_orders",
    "blog_posts",
    "podcast_episodes",
)


class RawTables:
    """Lazily opened raw tables under ``root``.

    A table named ``t`` is read from ``<root>/t.parquet`` (a file or a folder
    of Parquet parts). Reads are lazy, so Catalyst prunes columns and pushes
    filters into each scan of the jobs that use them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Wall-clock texts in the raw tables are UTC, whatever zone the session began with.
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream_source(self, name: str) -> tuple[str, str]:
        """Folder and file pattern of a table for a stream, be it a file or a folder of parts."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if files.getFileStatus(path).isDirectory():
            return self.path(name), "*.parquet"
        return self.root, f"{name}.parquet"

    def shards(self, pattern: str) -> DataFrame:
        """All shards matching ``<root>/<pattern>`` as one table.

        Daily export shards may gain columns over time, so their schemas are
        merged; a column missing from older shards reads as NULL.
        """
        return self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/{pattern}")

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)


def shard_dates(spark: SparkSession, folder: str) -> dict[dt.date, str]:
    """Path of every daily shard in a folder, by the date at the end of its name (``events_20251231``, ``day=20251231``)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = {}
    for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path):
        name = status.getPath().getName()
        digits = re.search(r"(?<!\d)\d{8}$", name)
        if digits and status.isDirectory():
            found[dt.datetime.strptime(digits[0], "%Y%m%d").date()] = f"{folder}/{name}"
    return found


def read_shards(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The given shards as one table, with each row's ``shard_date``.

    No other shard is opened. Shards may gain columns over time; a column that
    older ones lack reads as NULL.
    """
    day = F.regexp_extract("_metadata.file_path", r"(\d{8})/[^/]*$", 1)
    return spark.read.option("mergeSchema", "true").parquet(*paths).withColumn("shard_date", F.to_date(day, "yyyyMMdd"))
