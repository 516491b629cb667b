"""Continuously keep the latest load of each video-day report row.

A streaming ``max_by`` per (video, day), ordered by (load id, row id), keeps
the newest version in the state store, so an older load that arrives late
never replaces a newer one. Updated keys are merged into the target table
in ``foreachBatch`` as a new version of the touched dates; the merge is by
key with whole rows, so replays are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.plans.staging import STAGE_VIDEO_DAILY_SQL, shape_video_daily
from tessera.sources.dated import merge_batch
from tessera.streaming.files import landed_files

KEYS = ("video_id", "date")
METRICS = (
    "views",
    "estimated_minutes_watched",
    "subscribers_gained",
    "likes",
    "comments",
    "shares",
    "estimated_revenue",
    "average_view_duration",
    "average_view_percentage",
    "_dlt_load_id",
    "_dlt_id",
)


def latest_rows(rows: DataFrame) -> DataFrame:
    """Newest version per (video, day) as a grouped ``max_by``."""
    order = F.struct("_dlt_load_id", "_dlt_id")
    agg = rows.groupBy("video_id", "date").agg(F.max_by(F.struct(*METRICS), order).alias("_r"))
    return agg.select("video_id", "date", *[F.col(f"_r.{m}").alias(m) for m in METRICS])


def start_video_daily_latest(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    file_glob: str | None = None,
    batch_bytes: int = 64 << 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the upserting stream over Parquet report files in ``source_dir``."""
    landed = landed_files(spark, source_dir, schema, file_glob, batch_bytes)
    latest = latest_rows(landed)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, target, shape_video_daily(batch), ["video_id", "date"], "date", batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB): the final table equals the batch staging of video days.
VIDEO_DAILY_LATEST_SQL = STAGE_VIDEO_DAILY_SQL
