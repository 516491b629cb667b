"""A folder of versioned Parquet tables.

Writes never touch a version that may be being read: each write creates a
new version folder, and a small log table records committed versions.
Readers take the latest committed version. This gives replace and upsert
semantics on plain Parquet without a table format on the classpath.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import STORE_CONF, shared_dir


def new_run_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:10]}"


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """The commit log at ``path``; None where nothing was committed yet. Any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class TableStore:
    """Versioned tables under one root folder.

    The root is ``root``, else the session's ``tessera.store.dir``. With either, later runs
    find the tables of earlier ones: loads merge into them, exports replace them and
    streams resume. With neither, the store begins empty in a new folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        root = root or spark.conf.get(STORE_CONF, None)
        self.root = (root or f"{shared_dir(spark)}/tessera-tables/{new_run_id()}").rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``name`` and commit it; return its path."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/v={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        log = self.spark.createDataFrame([(version, path)], "version string, path string")
        log.coalesce(1).write.mode("append").parquet(self._log_path(name))
        return path

    def versions(self, name: str) -> list[str]:
        log = read_log(self.spark, self._log_path(name))
        return [r["path"] for r in log.orderBy("version").collect()] if log else []

    def latest_path(self, name: str) -> str | None:
        log = read_log(self.spark, self._log_path(name))
        return log.agg(F.max_by("path", "version")).first()[0] if log else None

    def read(self, name: str) -> DataFrame:
        path = self.latest_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def exists(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version and return a DataFrame over what was written."""
        path = self.write(df, name, partition_by)
        return self.spark.read.parquet(path)
