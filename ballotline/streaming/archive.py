"""The topics' archive: every record kept for good, in a table split by topic and day.

A broker deletes old records; the archive lets everything be recounted later.
Values are copied byte for byte, readable or not.  A record is one (topic,
partition, offset).  Copies of it are kept once: each micro-batch is compared
with what the archive holds of the same topics and days, and nothing else is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotline import schemas, session
from ballotline.sources.topics import TopicSource, read_record_streams
from ballotline.streaming.ledger import CommittedTable
from ballotline.streaming.runner import trigger_options

ARCHIVE_FIELDS = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value", "day"]
ARCHIVE_SCHEMA = T.StructType([
    *[schemas.RECORD_SCHEMA[name] for name in ARCHIVE_FIELDS[:-1]], T.StructField("day", T.DateType())])
RECORD_ID = ["topic", "partition", "offset"]


def archive_table(folder: str) -> CommittedTable:
    return CommittedTable(folder, ARCHIVE_SCHEMA, split_by=("topic", "day"))


def archive_batch(records: DataFrame, batch_id: int, archive: CommittedTable) -> None:
    """Add one micro-batch's new records to the archive; safe to replay."""
    spark = records.sparkSession
    if archive.has(spark, batch_id):
        return
    records = records.withColumn("day", F.to_date("timestamp")).persist()
    try:
        # A few rows: one per topic and calendar day.
        places = records.select("topic", "day").distinct().collect()
        held = archive.read(spark, batch_id).where(
            F.col("topic").isin([p.topic for p in places]) & F.col("day").isin([p.day for p in places]))
        new = records.dropDuplicates(RECORD_ID).join(held.select(*RECORD_ID), RECORD_ID, "left_anti")
        # Ranges keep a day's files few, and deal a busy day over many tasks.
        archive.commit(new.repartitionByRange("topic", "day", "partition", "offset"), batch_id)
    finally:
        records.unpersist()


def start_archive(spark: SparkSession, topics: list[TopicSource], archive: CommittedTable, checkpoint: str,
                  available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Archive the topics from their oldest retained records; records deleted before they are read are skipped."""
    session.configure(spark)
    archive.create_if_absent(spark)
    writer = (read_record_streams(spark, topics).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: archive_batch(df, batch_id, archive)))
    trigger = trigger_options(available_now, interval)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
