"""Streams over Parquet files that land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def landed_files(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None, batch_bytes: int) -> DataFrame:
    """New files of ``folder`` as a stream whose micro-batches hold about ``batch_bytes``, but at least a file.

    State that never expires outgrows executor memory, so the session's streams are set to keep it in RocksDB.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)
