"""Publishing keyed or unkeyed JSON messages to a topic.

A topic is either a live Kafka topic or a folder of landed record files with
the columns a Kafka source produces.  Folder topics are written one committed
micro-batch at a time, so a replayed batch publishes nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.sinks import files
from ballotline.sinks.tables import batch_path, commit_batch

# Offsets of published records start above every landed offset, and each batch
# starts above the one before it.  Within a batch, the tasks take turns: row r
# of task t gets (r << 20) + t, so offsets grow with the rows, not the tasks.
_FIRST_OFFSET = 1 << 44
_TASK_BITS = 20
_ROW_BITS = 33  # of monotonically_increasing_id

# Kafka messages carry the micro-batch that published them.
BATCH_HEADER = "batch_id"


@dataclass(frozen=True)
class TopicSink:
    """Where messages go: ``folder`` for landed record files, or Kafka."""

    topic: str
    folder: str | None = None
    kafka_servers: str | None = None
    partitions: int = 6


def json_value(columns: list[str], write_nulls: bool) -> Column:
    """A JSON object of ``columns``; NULL members written as null or left out.

    Timestamps are written as 'yyyy-MM-dd HH:mm:ss' in the session zone (UTC).
    """
    options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}
    if write_nulls:
        options["ignoreNullFields"] = "false"
    return F.to_json(F.struct(*[F.col(c) for c in columns]), options)


def _next_offset(spark: SparkSession, folder: str, batch_id: int) -> int:
    """One above the last offset published before ``batch_id``."""
    names = [name for name in files.list_names(spark, folder) if name.startswith("batch_id=")]
    earlier = sorted((int(name.partition("=")[2]) for name in names if int(name.partition("=")[2]) < batch_id), reverse=True)
    for before in earlier:  # the first one, unless it published nothing
        last = spark.read.parquet(batch_path(folder, before)).agg(F.max("offset")).first()[0]
        if last is not None:
            return last + 1
    return _FIRST_OFFSET


def publish(messages: DataFrame, sink: TopicSink, batch_id: int) -> bool:
    """Publish a DataFrame of ``key`` (string or NULL) and ``value`` (string).

    Returns False when this batch was already published to a folder topic.
    """
    key = F.col("key").cast("binary") if "key" in messages.columns else F.lit(None).cast("binary")
    if sink.kafka_servers:
        header = F.struct(F.lit(BATCH_HEADER).alias("key"), F.lit(str(int(batch_id))).cast("binary").alias("value"))
        (messages.select(key.alias("key"), F.col("value").cast("binary").alias("value"), F.array(header).alias("headers"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", sink.kafka_servers)
         .option("topic", sink.topic)
         .save())
        return True
    start = _next_offset(messages.sparkSession, sink.folder, int(batch_id))
    row = F.monotonically_increasing_id()
    part = F.when(key.isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(key), F.lit(sink.partitions))).cast("int")
    records = messages.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(sink.topic).alias("topic"),
        part.alias("partition"),
        (F.lit(start) + F.shiftleft(row.bitwiseAND(F.lit((1 << _ROW_BITS) - 1)), _TASK_BITS)
         + F.shiftright(row, _ROW_BITS)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    return commit_batch(records, sink.folder, batch_id)
