"""One vote per voter enforced on the vote stream itself.

Per micro-batch the earliest message of each voter is accepted unless the
voter already holds a vote (stored before the run, or accepted by an earlier
batch); every other message is a reject with its reason.  Accepted rows and
rejects are committed under the batch id, so a replay adds nothing, and the
set of accepted voters survives restarts in the committed table (or, with
the keyed-state strategy, in the query's state store).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotline import schemas, session
from ballotline.operators.decode import decode_votes
from ballotline.operators.first_vote import accepted_votes, rejected_votes
from ballotline.sources.topics import TopicSource, read_record_stream
from ballotline.streaming.keyed_first_vote import KEYED_CONF, RECORD_COORDINATES, STRATEGIES, judged_stream
from ballotline.streaming.ledger import CommittedTable, held_votes, reject_schema
from ballotline.streaming.runner import start_with_state_partitions, trigger_options

FIRST_VOTE_COLUMNS = schemas.FIRST_VOTE_COLUMNS
ACCEPTED_VOTE_SCHEMA = T.StructType([
    T.StructField("voter_id", T.StringType()), T.StructField("candidate_id", T.StringType()),
    T.StructField("candidate_name", T.StringType()), T.StructField("party", T.StringType()),
    T.StructField("voter_gender", T.StringType()), T.StructField("voting_time", T.TimestampType()),
    T.StructField("vote", T.IntegerType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])
VOTE_REJECTS = reject_schema([("partition", T.IntegerType()), ("offset", T.LongType()),
                              ("voter_id", T.StringType()), ("candidate_id", T.StringType())])


@dataclass(frozen=True)
class FirstVoteOutputs:
    stored: DataFrame | None
    accepted: CommittedTable
    rejects: CommittedTable
    checkpoint: str

    @staticmethod
    def under(root: str, stored: DataFrame | None) -> "FirstVoteOutputs":
        return FirstVoteOutputs(stored, CommittedTable(f"{root}/accepted", ACCEPTED_VOTE_SCHEMA),
                                CommittedTable(f"{root}/rejected", VOTE_REJECTS), f"{root}/checkpoint")


def first_vote_batch(batch: DataFrame, batch_id: int, out: FirstVoteOutputs) -> None:
    """Accept each voter's earliest message in the batch unless the voter
    already holds a vote; commit rejects, then accepted rows; safe to replay."""
    spark = batch.sparkSession
    if out.accepted.has(spark, batch_id):
        return
    batch = batch.drop("value_text").persist()
    held = held_votes(batch, out.stored, out.accepted.read(spark, batch_id))
    try:
        rejected = rejected_votes(batch, held.where("before_run"), ["partition", "offset", "voter_id", "candidate_id"],
                                  held.where("NOT before_run"))
        out.rejects.commit(rejected, batch_id)
        out.accepted.commit(accepted_votes(batch, held, FIRST_VOTE_COLUMNS), batch_id)
    finally:
        held.unpersist()
        batch.unpersist()


def judged_first_vote_batch(batch: DataFrame, batch_id: int, out: FirstVoteOutputs) -> None:
    """Commit a batch already judged by the keyed state: rejects, then accepted rows."""
    spark = batch.sparkSession
    if out.accepted.has(spark, batch_id):
        return
    batch = batch.drop("value_text").persist()
    try:
        out.rejects.commit(batch.where(F.col("reason").isNotNull()), batch_id)
        out.accepted.commit(batch.where(F.col("reason").isNull()), batch_id)
    finally:
        batch.unpersist()


def start_first_vote(spark: SparkSession, votes: TopicSource, out: FirstVoteOutputs,
                     available_now: bool = True, interval: str | None = None,
                     strategy: str = "ledger_join", state_partitions: int | None = None) -> StreamingQuery:
    """Start one-vote-per-voter on the vote stream, with either strategy."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    session.configure(spark)
    out.accepted.create_if_absent(spark)
    decoded = decode_votes(read_record_stream(spark, votes),
                           ["voter_id", "candidate_id", "candidate_name", "party", "voter_gender", "voting_time", "vote"],
                           keep=RECORD_COORDINATES)
    judged = strategy == "keyed_state"
    if judged:
        stream = judged_stream(decoded, out.stored, RECORD_COORDINATES + FIRST_VOTE_COLUMNS[:-2])
        sink = judged_first_vote_batch
    else:
        stream, sink = decoded, first_vote_batch
    writer = (stream.writeStream.option("checkpointLocation", out.checkpoint)
              .foreachBatch(lambda df, bid: sink(df, bid, out)))
    trig = trigger_options(available_now, interval)
    if trig:
        writer = writer.trigger(**trig)
    return start_with_state_partitions(spark, writer, state_partitions, KEYED_CONF if judged else None)
