"""Vote recording: each voter on the voter topic becomes at most one vote.

Per micro-batch, in order:

1. decode the voter records (a record that does not parse, or has no
   voter_id, is rejected as a row, never ending the job);
2. keep each voter's first record in arrival order, unless the voter already
   holds a vote in the ledger (stored rows, or batches committed before this
   one -- so a replayed batch sees exactly what it saw the first time);
3. give the voter a candidate from the snapshot taken when the job started,
   stamp the processing time and a weight of 1;
4. commit the rejects, then the accepted votes, under the batch id;
5. publish the committed votes to the vote topic, keyed by voter_id.

A batch whose votes are already committed is not recomputed: only a missing
publish is retried from the committed rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotline import schemas, session
from ballotline.operators.decode import decode_voters
from ballotline.operators.enrich import CandidateSnapshot, stamp
from ballotline.operators.first_vote import accepted_votes, rejected_votes
from ballotline.sinks.tables import is_committed
from ballotline.sinks.topics import TopicSink, json_value, publish
from ballotline.sources.topics import TopicSource, read_record_streams
from ballotline.streaming.ledger import CommittedTable, Ledger, held_votes, reject_schema, vote_record_schema
from ballotline.streaming.keyed_first_vote import KEYED_CONF, RECORD_COORDINATES, STRATEGIES, judged_stream
from ballotline.streaming.runner import await_all, start_with_state_partitions, trigger_options

RECORD_ID = ["partition", "offset"]
VOTER_REJECTS = reject_schema([("partition", T.IntegerType()), ("offset", T.LongType()),
                               ("voter_id", T.StringType())])


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


@dataclass(frozen=True)
class RecordingOutputs:
    """The votes ledger, the vote topic and the rejects table vote recording writes, and its checkpoint."""

    ledger: Ledger
    votes: TopicSink
    rejects: CommittedTable
    checkpoint: str


def vote_messages(votes: DataFrame) -> DataFrame:
    """Committed votes as keyed messages: key voter_id, value the 15-field JSON
    record with NULLs written and voting_time as 'yyyy-MM-dd HH:mm:ss'."""
    return votes.select(F.col("voter_id").alias("key"),
                        json_value(schemas.VOTE_FIELDS, write_nulls=True).alias("value"))


def record_batch(batch: DataFrame, batch_id: int, snapshot: CandidateSnapshot, out: RecordingOutputs,
                 clock: Callable[[], dt.datetime] = utc_now, judged: bool = False) -> None:
    """Record one micro-batch of decoded voter records; safe to replay.

    With ``judged`` the rows already carry their ``reason`` (NULL = accepted)
    from the keyed-state strategy; otherwise the batch is checked here against
    the ledger.
    """
    spark = batch.sparkSession
    ledger = out.ledger.appended
    if not ledger.has(spark, batch_id):
        if not judged:
            batch = batch.dropDuplicates(RECORD_ID)  # a record landed twice is one record
        batch = batch.drop("value_text").persist()
        held = None
        try:
            if judged:
                rejected = batch.where(F.col("reason").isNotNull()).select("partition", "offset", "voter_id", "reason")
                accepted = batch.where(F.col("reason").isNull())
                rejected = rejected.dropDuplicates(RECORD_ID).join(accepted.select(*RECORD_ID), RECORD_ID, "left_anti")
            else:
                held = held_votes(batch, out.ledger.stored, ledger.read(spark, batch_id))
                # A record may land again after its batch; it was judged then.
                judged_before = held.select(*RECORD_ID).unionByName(out.rejects.read(spark, batch_id).select(*RECORD_ID))
                new = batch.join(judged_before, RECORD_ID, "left_anti")
                rejected = rejected_votes(new, held.where("before_run"), ["partition", "offset", "voter_id"],
                                          held.where("NOT before_run"))
                accepted = accepted_votes(new, held, schemas.VOTER_FIELDS + ["partition", "offset"])
            out.rejects.commit(rejected, batch_id)
            now = F.lit(clock()).cast("timestamp")
            votes = stamp(snapshot.enrich(accepted), now)
            ledger.commit(votes, batch_id)
        finally:
            if held is not None:
                held.unpersist()
            batch.unpersist()
    # A folder topic knows which batches it holds.  Kafka may get a batch again,
    # so a tally of that topic has to count each voter once.
    if out.votes.folder is None or not is_committed(spark, out.votes.folder, batch_id):
        publish(vote_messages(ledger.read_batch(spark, batch_id)), out.votes, batch_id)


def start_recording(spark: SparkSession, voters: TopicSource | list[TopicSource], candidates: DataFrame, out: RecordingOutputs,
                    available_now: bool = True, interval: str | None = None,
                    clock: Callable[[], dt.datetime] = utc_now, strategy: str = "ledger_join",
                    state_partitions: int | None = None) -> StreamingQuery:
    """Start vote recording; fails before starting when there are no candidates."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    session.configure(spark)
    snapshot = CandidateSnapshot.take_once(candidates, out.checkpoint + "_candidates")
    out.ledger.appended.create_if_absent(spark)
    records = decode_voters(read_record_streams(spark, voters), keep=RECORD_COORDINATES)
    judged = strategy == "keyed_state"
    if judged:
        records = judged_stream(records, out.ledger.stored, RECORD_COORDINATES + schemas.VOTER_FIELDS)
    writer = (records.writeStream.option("checkpointLocation", out.checkpoint)
              .foreachBatch(lambda df, bid: record_batch(df, bid, snapshot, out, clock, judged)))
    trig = trigger_options(available_now, interval)
    if trig:
        writer = writer.trigger(**trig)
    return start_with_state_partitions(spark, writer, state_partitions, KEYED_CONF if judged else None)


def run_recording(spark: SparkSession, voters: TopicSource | list[TopicSource], candidates: DataFrame, out: RecordingOutputs,
                  clock: Callable[[], dt.datetime] = utc_now, strategy: str = "ledger_join") -> None:
    await_all([start_recording(spark, voters, candidates, out, clock=clock, strategy=strategy)])


def outputs_under(root: str, stored_ledger: DataFrame | None) -> RecordingOutputs:
    """Every output of vote recording as a folder under ``root``, on top of the stored ledger rows."""
    return RecordingOutputs(
        ledger=Ledger(stored_ledger, CommittedTable(f"{root}/ledger", vote_record_schema())),
        votes=TopicSink("voting_topic", folder=f"{root}/topics/voting_topic"),
        rejects=CommittedTable(f"{root}/rejected_voters", VOTER_REJECTS),
        checkpoint=f"{root}/checkpoints/record_votes",
    )
