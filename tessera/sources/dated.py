"""Append-only tables versioned per date, for merges that touch few dates.

A merge (a load batch or a streaming micro-batch) reads the current rows
of the dates it touches, replaces its keys there, and writes the result as
a new version folder holding only those dates. A small log of numbered commits
records, per date, which version is current. Nothing is overwritten or removed,
so the cost of a merge follows the batch rather than the table, readers never see a
half written date, and a merge that fails before its commit leaves an unused
folder and nothing else. Merges carry totals or whole rows per key, so replaying one
writes the same values again.

Merges may run at once. A commit takes the next free number by a rename that
fails if the number is taken, so of two merges one comes second. If the
commits that came before it since it read the table touched one of its dates, its rows
are out of date, and it merges again. Otherwise it takes the next number. This needs
storage with atomic renames, such as HDFS.
"""

from __future__ import annotations

import uuid
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.store import read_log

LOG = "_log"
DATA = "data"


def _among(column: str, dates: list) -> Column:
    """Whether a column holds one of the dates, of which one may be NULL."""
    known = F.col(column).isin([d for d in dates if d is not None])
    return known | F.col(column).isNull() if None in dates else known


def read_target(
    spark: SparkSession, target: str, columns: list[str], partition_col: str = "date", dates: list | None = None, until: int | None = None
) -> DataFrame:
    """Current rows of the target: for each date, those of its latest version.

    With ``dates``, only rows of those dates, read from the versions that hold them.
    With ``until``, the table as it was after that commit.
    """
    log = spark.read.parquet(f"{target}/{LOG}")
    if until is not None:
        log = log.where(F.col("commit") <= until)
    if dates is not None:
        log = log.where(_among("part", dates))
    latest = log.groupBy("part").agg(F.max_by("version", "commit").alias("version"))
    # Read only versions that are still current for some date; superseded
    # versions are skipped without being listed or scanned. The list is as
    # long as the number of merges since the last compaction.
    live = sorted(r[0] for r in latest.select("version").distinct().collect())
    base = f"{target}/{DATA}"
    data = spark.read.option("basePath", base).parquet(*[f"{base}/version={v}" for v in live] or [base])
    if dates is not None:
        data = data.where(_among(partition_col, dates))
    current = data.join(
        latest, data[partition_col].eqNullSafe(latest["part"]) & (data["version"] == latest["version"]), "left_semi"
    )
    return current.select(*[F.col(c) for c in columns])


def merge_batch(
    spark: SparkSession, target: str, batch: DataFrame, keys: list[str], partition_col: str, batch_id: int
) -> None:
    """Replace the batch's keys (NULLs compare equal) in the dates it touches.

    A target without a log takes the batch as its first version, as it is.
    The last merge to commit wins, whatever its ``batch_id``.
    """
    part_type = batch.schema[partition_col].dataType
    if not last_commit(spark, target):
        # First version: write the batch once, then list its dates from the
        # written files (one column), instead of computing the batch twice.
        version = _new_version(batch_id)
        path = f"{target}/{DATA}/version={version}"
        batch.sortWithinPartitions(partition_col).write.mode("errorifexists").parquet(path)
        if _commit(spark, target, _dates(spark.read.parquet(path), partition_col), part_type, version, 0):
            return
    # The batch is read several times, and again after a conflict; keep it
    # instead of recomputing its plan each time.
    batch = batch.persist()
    try:
        touched = _dates(batch, partition_col)
        while touched:
            seen, version = last_commit(spark, target), _new_version(batch_id)
            _write_merged(spark, target, batch, keys, partition_col, touched, version, seen)
            if _commit(spark, target, touched, part_type, version, seen):
                return
    finally:
        batch.unpersist()


def replace_dates(spark: SparkSession, target: str, rows: DataFrame, dates: list, partition_col: str = "date") -> None:
    """Replace all rows of the given dates; a date without new rows ends up empty. ``rows`` holds no other dates."""
    version = _new_version(0)
    rows.sortWithinPartitions(partition_col).write.mode("errorifexists").parquet(f"{target}/{DATA}/version={version}")
    _commit(spark, target, dates, rows.schema[partition_col].dataType, version, None)


def _new_version(batch_id: int) -> str:
    return f"v{batch_id}-{uuid.uuid4().hex}"


def _dates(batch: DataFrame, partition_col: str) -> list:
    """The dates of one batch: a small, bounded list."""
    return [r[0] for r in batch.select(partition_col).distinct().collect()]


def last_commit(spark: SparkSession, target: str) -> int:
    """Number of the newest commit; 0 for a table that has none."""
    log = read_log(spark, f"{target}/{LOG}")
    return (log.agg(F.max("commit")).first()[0] or 0) if log else 0


def _write_merged(
    spark: SparkSession, target: str, batch: DataFrame, keys: list[str], partition_col: str, touched: list, version: str, seen: int
) -> None:
    """Write the touched dates with the batch merged into their rows as of the commit ``seen``."""
    columns = batch.columns
    in_touched = read_target(spark, target, columns, partition_col, touched, seen)
    b = batch.select(*[batch[k].alias(f"_k_{k}") for k in keys]).distinct()
    cond = reduce(lambda x, y: x & y, [in_touched[k].eqNullSafe(b[f"_k_{k}"]) for k in keys])
    merged = in_touched.join(b, cond, "left_anti").unionByName(batch.select(*columns))
    # Sorted files let later merges skip the parts that hold other dates.
    merged.sortWithinPartitions(partition_col).write.mode("errorifexists").parquet(f"{target}/{DATA}/version={version}")


def _commit(spark: SparkSession, target: str, touched: list, part_type, version: str, seen: int | None) -> bool:
    """Make a version current for its dates, unless one of them changed after the commit ``seen``, if given."""
    entry = f"{target}/{LOG}/_{version}"  # readers of the log don't see names with an underscore
    log_schema = StructType([StructField("part", part_type), StructField("version", StringType())])
    # A table that begins without rows still gets its first commit.
    spark.createDataFrame([(d, version) for d in touched or [None]], log_schema).coalesce(1).write.parquet(entry)
    number = last_commit(spark, target) if seen is None else seen
    while not _rename(spark, entry, f"{target}/{LOG}/commit={number + 1}"):
        number = last_commit(spark, target)
        if seen is not None:
            since = spark.read.parquet(f"{target}/{LOG}").where(F.col("commit") > seen)
            if since.where(_among("part", touched)).limit(1).count():
                return False
    return True


def _rename(spark: SparkSession, source: str, free: str) -> bool:
    """Rename a folder if its new name is free."""
    fs = spark._jvm.org.apache.hadoop.fs
    files = fs.FileContext.getFileContext(fs.Path(source).toUri(), spark._jsc.hadoopConfiguration())
    try:
        files.rename(fs.Path(source), fs.Path(free), spark.sparkContext._gateway.new_array(fs.Options.Rename, 0))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def compact(spark: SparkSession, target: str, into: str, columns: list[str], partition_col: str = "date") -> None:
    """Copy the current rows of ``target`` into a new table at ``into``.

    The new table has a single version per date. The old table is left as
    it is; switching readers over and retiring it is an operations step.
    """
    current = read_target(spark, target, columns, partition_col)
    merge_batch(spark, into, current, [partition_col], partition_col, 0)
