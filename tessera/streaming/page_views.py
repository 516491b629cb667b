"""Continuously count page views per day and page, late events included.

The count is a stateful streaming aggregation without a watermark, so a
late event still updates its (day, page) total. Each micro-batch hands its
updated totals to ``foreachBatch``, which writes the touched dates as a new
version of the target (see ``tessera.sources.dated``). Totals (not
increments) are merged, so a replayed batch writes the same values again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions import param_value
from tessera.plans.staging import STAGE_PAGE_VIEWS_CTE, with_ctes
from tessera.sources.dated import merge_batch
from tessera.streaming.files import landed_files

KEYS = ("date", "page_location")


def page_views(events: DataFrame) -> DataFrame:
    """Page-view rows with date and page URL (works on streams and tables)."""
    pv = events.where(F.col("event_name") == "page_view")
    return pv.select(
        F.try_to_date("event_date", "yyyyMMdd").alias("date"),
        param_value("event_params", "page_location").alias("page_location"),
    )


def start_page_view_counts(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    batch_bytes: int = 64 << 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting stream over Parquet files landing in ``source_dir``.

    ``target`` is the folder of the counts table; read it with
    ``tessera.sources.dated.read_target``.
    """
    landed = landed_files(spark, source_dir, schema, file_glob, batch_bytes)
    counts = page_views(landed).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("views"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, target, batch, list(KEYS), "date", batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB): the final counts equal a batch count of page views.
PAGE_VIEW_COUNTS_SQL = with_ctes(
    {"pv": STAGE_PAGE_VIEWS_CTE}, "SELECT date, page_location, count(*) AS views FROM pv GROUP BY date, page_location"
)
