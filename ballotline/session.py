"""Session settings the jobs rely on, and the shared work folder.

Jobs never build their own session; they adjust the one they are given.
Times are read and written as UTC, so the session zone is pinned to UTC.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs for correct results or a sound plan.
REQUIRED_CONF = {
    # Vote times travel as zone-less UTC text; parse and print them as UTC.
    "spark.sql.session.timeZone": "UTC",
    # Runtime re-planning: coalesce small shuffles, split skewed join partitions
    # (one voter may send a large share of all messages).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply REQUIRED_CONF to a running session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, committed micro-batches and intermediate tables all
    live under it, so they survive the loss of any executor.  A session on a
    cluster must name it.  A ``local[...]`` session runs on one machine, so
    when it names none a fresh folder is made for it and set as its
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        root = tempfile.mkdtemp(prefix="ballotline-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def database_of(folder: str) -> str:
    """A catalog name for the tables of one run, taken from its work folder."""
    return re.sub(r"\W", "_", folder.rstrip("/").rpartition("/")[2])
