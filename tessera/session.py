"""Session helpers: where shared output goes, and a session for local runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

TABLES_CONF = "tessera.tables.dir"
#: Folder of tables that outlive a run; unset, every run begins with none.
STORE_CONF = "tessera.store.dir"


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for written tables and lineage cuts.

    Taken from ``tessera.tables.dir`` if set, else from the cluster's
    ``spark.checkpoint.dir``, else from the SQL warehouse folder. All three
    name storage every executor can reach.
    """
    for key in (TABLES_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    ckpt = spark.sparkContext.getCheckpointDir()
    if ckpt:
        return ckpt.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write to the shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = shared_dir(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return target


def local_session(app: str = "tessera", cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A session for local runs and tests: UTC clock, AQE on, no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def materialize(df):
    """Compute ``df`` once and cut its lineage, for a result read more than once.

    Uses a reliable checkpoint in the shared checkpoint folder, so the data
    survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
