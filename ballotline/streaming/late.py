"""Late votes flagged as the vote stream arrives.

Each micro-batch is checked with the same operator as the batch report,
seeded with the largest vote time committed by earlier batches.  The result
is exact when batches arrive in arrival order (a time-ordered landing, or a
topic read in order); the batch report stays the reference for any order.
Every batch commits its late rows, then its largest vote time, under its
batch id, so a replay adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotline import session
from ballotline.operators.arrival import late_rows
from ballotline.operators.decode import decode_votes
from ballotline.sources.topics import TopicSource, read_record_stream
from ballotline.streaming.ledger import CommittedTable
from ballotline.streaming.runner import trigger_options

LATE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("voter_id", T.StringType()), T.StructField("candidate_id", T.StringType()),
    T.StructField("voting_time", T.TimestampType()), T.StructField("lag_seconds", T.LongType()),
])
MARK_SCHEMA = T.StructType([T.StructField("max_voting_time", T.TimestampType())])


@dataclass(frozen=True)
class LateOutputs:
    late: CommittedTable
    marks: CommittedTable
    checkpoint: str

    @staticmethod
    def under(root: str) -> "LateOutputs":
        return LateOutputs(CommittedTable(f"{root}/late_votes", LATE_SCHEMA),
                           CommittedTable(f"{root}/vote_time_marks", MARK_SCHEMA), f"{root}/checkpoint")


def late_batch(batch: DataFrame, batch_id: int, out: LateOutputs, delay_seconds: int = 60) -> None:
    spark = batch.sparkSession
    if out.marks.has(spark, batch_id):
        return
    before = out.marks.read(spark, batch_id).agg(F.max("max_voting_time")).first()[0]
    batch = batch.drop("value_text").persist()
    try:
        late = late_rows(batch, ["voter_id", "candidate_id"], delay_seconds, before=before)
        out.late.commit(late, batch_id)
        out.marks.commit(batch.agg(F.max("voting_time").alias("max_voting_time")), batch_id)
    finally:
        batch.unpersist()


def start_late_votes(spark: SparkSession, votes: TopicSource, out: LateOutputs,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    session.configure(spark)
    out.marks.create_if_absent(spark)
    decoded = decode_votes(read_record_stream(spark, votes), ["voter_id", "candidate_id", "voting_time"])
    writer = (decoded.writeStream.option("checkpointLocation", out.checkpoint)
              .foreachBatch(lambda df, bid: late_batch(df, bid, out)))
    trig = trigger_options(available_now, interval)
    if trig:
        writer = writer.trigger(**trig)
    return writer.start()
