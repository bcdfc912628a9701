"""Spark session defaults and lineage helpers."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins at
# runtime (broadcasting aggregates that turn out small, splitting skewed
# partitions), and UTC keeps timestamp arithmetic identical everywhere.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cardlens",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``checkpoint_dir`` is only applied when the session has none; on a cluster
    it should point at shared storage and normally comes from
    ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    from_conf = spark.conf.get("spark.checkpoint.dir", None)
    if from_conf:
        spark.sparkContext.setCheckpointDir(from_conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, for jobs that can't do without one."""
    folder = configured_checkpoint_dir(spark)
    if folder is None:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return folder


def store_columns(df: DataFrame) -> DataFrame:
    """``df`` written once and read back by column, for wide tables that are read several times.

    Hundreds of columns take a small part of the room that their rows take in a checkpoint,
    and a reader loads only those it needs.  The Parquet files lie in the checkpoint folder;
    without one the frame is persisted.
    """
    folder = configured_checkpoint_dir(df.sparkSession)
    if folder is None:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{folder}/columns-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame, eager: bool = True) -> DataFrame:
    """Materialise ``df`` reliably so later stages do not recompute its lineage.

    With a shared checkpoint folder the rows are written there (they survive
    executor loss).  Without one the frame is persisted in memory and on disk;
    lost blocks are then recomputed from the lineage, which is still correct.
    """
    spark = df.sparkSession
    if configured_checkpoint_dir(spark):
        return df.checkpoint(eager=eager)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
