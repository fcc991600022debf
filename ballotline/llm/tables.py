"""Reading corpus tables and writing intermediate ones to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotline.session import checkpoint_root, fresh_work_dir

# Rows and bytes of one Arrow batch handed to a Python task, so that long texts don't fill its memory.
ARROW_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "33554432",
}


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table of the corpus, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of this session's Python tasks."""
    for key, value in ARROW_CONF.items():
        spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    This cuts the lineage, so a lost executor costs no recomputation, and the
    planner knows the written size: it broadcasts the table only below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_checkpoints(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
