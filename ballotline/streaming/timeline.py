"""The live timeline of the count: votes per candidate in fixed windows of voting time.

A streaming aggregate keeps one total per window and candidate.  Each
micro-batch publishes the totals it changed, so a late vote corrects the window
of its voting time, however old that is: no watermark evicts windows, whose
number grows with the days of voting and not with the votes.

Running totals are summed when the timeline is read.  Published, one late vote
would change every later window's message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotline import schemas, session
from ballotline.operators.changelog import latest_per_group, parse_updates
from ballotline.operators.decode import decode_votes
from ballotline.sinks.tables import read_committed
from ballotline.sinks.topics import TopicSink, json_value, publish
from ballotline.sources.topics import TopicSource, read_record_stream
from ballotline.streaming.runner import start_with_state_partitions, trigger_options

WINDOW = "15 minutes"
WINDOW_KEYS = ["window_start", "candidate_id"]
WINDOW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("candidate_id", T.StringType()),
    T.StructField("votes", T.LongType()),
])
STATE_PARTITIONS = 4


def votes_per_window(votes: DataFrame, window: str = WINDOW) -> DataFrame:
    """``window_start, candidate_id, votes`` of votes with a time and a candidate; NULL weights add nothing.

    Windows are aligned to 1970 in UTC, so quarter hours start on the quarter hour.
    """
    timed = votes.where(F.col("voting_time").isNotNull() & F.col("candidate_id").isNotNull())
    return (timed.groupBy(F.window("voting_time", window).alias("window"), "candidate_id")
            .agg(F.coalesce(F.sum("vote"), F.lit(0)).cast("bigint").alias("votes"))
            .select(F.col("window.start").alias("window_start"), "candidate_id", "votes"))


def start_timeline(spark: SparkSession, source: TopicSource, sink: TopicSink, checkpoint: str, window: str = WINDOW,
                   available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the timeline of a vote topic in ``sink``; a restart resumes from ``checkpoint``."""
    session.configure(spark)
    votes = decode_votes(read_record_stream(spark, source), ["candidate_id", "voting_time", "vote"])
    message = json_value(WINDOW_SCHEMA.fieldNames(), write_nulls=False).alias("value")

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch.select(message), sink, batch_id)

    writer = (votes_per_window(votes, window).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(write))
    trigger = trigger_options(available_now, interval)
    if trigger:
        writer = writer.trigger(**trigger)
    return start_with_state_partitions(spark, writer, STATE_PARTITIONS,
                                       {"spark.sql.streaming.noDataMicroBatches.enabled": "false"})


def timeline(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """``window_start, candidate_id, votes, total``: each window's latest votes and the running total up to it."""
    messages = read_committed(spark, sink.folder, schemas.RECORD_SCHEMA).select(
        "batch_id", F.col("value").cast("string").alias("value"))
    latest = latest_per_group(parse_updates(messages, WINDOW_SCHEMA), WINDOW_KEYS)
    so_far = Window.partitionBy("candidate_id").orderBy("window_start")
    return latest.withColumn("total", F.sum("votes").over(so_far))
