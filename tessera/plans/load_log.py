"""A log of loads, so that freshness is known without reading the loaded tables.

Every load adds one entry per feed, also when it brought no rows or nothing readable.
Running a load again replaces its entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.plans.freshness import load_id_time
from tessera.sources import TableStore
from tessera.sources.dated import last_commit, merge_batch, read_target

SCHEMA = "feed string, load_id string, loaded_at timestamp, pages bigint, rejected_pages bigint, rows bigint, status string"
COLUMNS = ["feed", "load_id", "loaded_at", "pages", "rejected_pages", "rows", "status"]


def _path(store: TableStore) -> str:
    return f"{store.root}/load_log"


def load_status(pages: Column, rejected_pages: Column, rows: Column) -> Column:
    """How a load went: nothing readable, no rows, or ok."""
    return F.when(pages <= rejected_pages, "unreadable").when(rows == 0, "no rows").otherwise("ok")


def log_loads(store: TableStore, loads: list[tuple]) -> None:
    """Add (feed, load id, pages, rejected pages, rows) of finished loads; feeds that don't come in pages have NULL there."""
    entries = store.spark.createDataFrame(loads, "feed string, load_id string, pages bigint, rejected_pages bigint, rows bigint")
    status = load_status(F.col("pages"), F.col("rejected_pages"), F.col("rows"))
    entries = entries.withColumns({"loaded_at": load_id_time(F.col("load_id")), "status": status}).select(*COLUMNS)
    merge_batch(store.spark, _path(store), entries, ["feed", "load_id"], "feed", 0)


def read_load_log(store: TableStore) -> DataFrame:
    """All logged loads."""
    if not last_commit(store.spark, _path(store)):
        return store.spark.createDataFrame([], SCHEMA)
    return read_target(store.spark, _path(store), COLUMNS, "feed")


def feed_freshness(log: DataFrame) -> DataFrame:
    """Per feed, its latest load, how that went, the latest load that brought rows, and the number of loads."""
    return log.groupBy("feed").agg(
        F.max("loaded_at").alias("last_loaded_at"),
        F.max_by("status", "load_id").alias("status"),
        F.max_by("rows", "load_id").alias("rows"),
        F.max(F.when(F.col("status") == "ok", F.col("loaded_at"))).alias("last_rows_at"),
        F.count("*").alias("loads"),
    )
