"""Topic records: landed as Parquet files, or read live from Kafka.

A record has the columns a Kafka source produces: key and value bytes, topic,
partition, offset, timestamp and timestampType.  A record is identified by
(topic, partition, offset); rows equal in those are copies of one record.
Arrival order is timestamp, then partition, then offset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.functions.text import utf8_text
from ballotline.sources.landed import landed_stream


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's records come from.

    ``path`` names landed Parquet record files: a folder, or one file.
    ``kafka_servers`` switches to a live Kafka topic named ``topic``.  A
    micro-batch is bounded by a number of files for landed records and by a
    number of records for Kafka.
    """

    path: str | None = None
    topic: str | None = None
    kafka_servers: str | None = None
    max_files_per_trigger: int | None = None
    max_records_per_trigger: int | None = None
    options: dict = field(default_factory=dict)


def read_records(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All retained records of a topic as a batch DataFrame."""
    if source.kafka_servers:
        return (spark.read.format("kafka")
                .option("kafka.bootstrap.servers", source.kafka_servers)
                .option("subscribe", source.topic)
                .option("startingOffsets", "earliest")
                .option("failOnDataLoss", "false")
                .options(**source.options)
                .load())
    return spark.read.schema(schemas.RECORD_SCHEMA).options(**source.options).parquet(source.path)


def read_record_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """A topic as a stream from its earliest retained record.

    Records that disappear before they are read (retention, lost offsets) are
    skipped instead of failing the query.
    """
    if source.kafka_servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.kafka_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest")
                  .option("failOnDataLoss", "false"))
        if source.max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_records_per_trigger)
        return reader.options(**source.options).load()
    return landed_stream(spark, source.path, schemas.RECORD_SCHEMA, source.max_files_per_trigger,
                         source.options).select(*schemas.RECORD_SCHEMA.fieldNames())


def text_records(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text; invalid sequences become U+FFFD."""
    return records.select(
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
        "topic", "partition", "offset", "timestamp",
    )


def read_record_streams(spark: SparkSession, sources: "TopicSource | list[TopicSource]") -> DataFrame:
    """One stream over several topic locations (landed files and published folders)."""
    if isinstance(sources, TopicSource):
        return read_record_stream(spark, sources)
    names = schemas.RECORD_SCHEMA.fieldNames()
    streams = [read_record_stream(spark, s).select(*names) for s in sources]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
