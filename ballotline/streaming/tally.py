"""The live tally: two running aggregates over the vote topic.

One decoded vote stream feeds two queries, each with its own checkpoint:

* votes per candidate -- sum of vote weights, published to ``votes_per_candidate``;
* votes by gender     -- rows naming a candidate, per voter gender, written in
  SQL and published to ``votes_by_gender``.

Each micro-batch publishes the new total of every group it touched, as an
unkeyed JSON object with NULL members left out.  A one-minute watermark is
declared on voting_time; since voting_time is not a grouping key it evicts no
state and drops no late row, so late votes are counted.  Each aggregate plans
as partial and final hash aggregates around one shuffle on its keys, with the
totals kept in the state store under the query's checkpoint.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ballotline import schemas, session
from ballotline.operators import tally
from ballotline.operators.changelog import latest_per_group, parse_updates
from ballotline.operators.decode import decode_votes, quarantine
from ballotline.sinks.tables import read_committed
from ballotline.sinks.topics import TopicSink, publish
from ballotline.sources.topics import TopicSource, read_record_stream
from ballotline.streaming.keyed_first_vote import KEYED_CONF
from ballotline.streaming.runner import (await_all, start_parquet_append, start_with_state_partitions,
                                        trigger_options)

WATERMARK_DELAY = "1 minute"

# State partitions of each tally: the state holds one row per candidate (and
# gender) group, a few dozen rows whatever the number of votes.
TALLY_STATE_PARTITIONS = 4

# The watermark evicts nothing (voting_time is not a grouping key), so a
# micro-batch without new data could publish nothing; do not run one.
_TALLY_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# What the two tallies read from each message.
TALLY_FIELDS = schemas.GENDER_TALLY_KEYS + ["voting_time", "vote"]


@dataclass(frozen=True)
class TallyOutputs:
    """Sinks and checkpoints of the live tally."""

    per_candidate: TopicSink
    by_gender: TopicSink
    checkpoints: str
    quarantine: str | None = None

    @staticmethod
    def under(root: str) -> "TallyOutputs":
        """All outputs as folders under one root."""
        return TallyOutputs(
            per_candidate=TopicSink("votes_per_candidate", folder=f"{root}/topics/votes_per_candidate"),
            by_gender=TopicSink("votes_by_gender", folder=f"{root}/topics/votes_by_gender"),
            checkpoints=f"{root}/checkpoints",
            quarantine=f"{root}/quarantine",
        )


def decoded_vote_stream(spark: SparkSession, source: TopicSource, fields: list[str] | None = None) -> DataFrame:
    """The vote topic as a stream of typed votes with the watermark declared."""
    session.configure(spark)
    records = read_record_stream(spark, source)
    votes = decode_votes(records, fields or TALLY_FIELDS)
    return votes.withWatermark("voting_time", WATERMARK_DELAY)


def first_per_voter(votes: DataFrame) -> DataFrame:
    """One message per voter; messages without a voter id all stay.

    A topic that is published at least once repeats votes after a failure.  The
    state holds every voter id seen, so it is never evicted and needs RocksDB.
    """
    voter = F.coalesce(F.concat(F.lit("v"), "voter_id"), F.concat_ws(":", "partition", "offset"))
    return votes.withColumn("voter", voter).dropDuplicates(["voter"]).drop("voter")


def _changelog_writer(sink: TopicSink):
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch holds at most one update per group: one file is enough.
        publish(tally.tally_message(batch).coalesce(1), sink, batch_id)
    return write


def start_tally(spark: SparkSession, source: TopicSource, out: TallyOutputs,
                available_now: bool = True, interval: str | None = None,
                which: tuple[str, ...] = ("per_candidate", "by_gender"),
                state_partitions: int | None = TALLY_STATE_PARTITIONS,
                once_per_voter: bool = False) -> list[StreamingQuery]:
    """Start the tally queries; each resumes from its own checkpoint.

    With ``once_per_voter``, repeated messages of a voter are left out.  Voters
    are then spread over the session's shuffle partitions, not ``state_partitions``.
    """
    conf = _TALLY_CONF
    if once_per_voter:
        votes = first_per_voter(decoded_vote_stream(spark, source, ["voter_id", *TALLY_FIELDS]))
        state_partitions, conf = None, _TALLY_CONF | KEYED_CONF
    else:
        votes = decoded_vote_stream(spark, source)
    aggregates = {
        "per_candidate": (tally.votes_per_candidate(votes), out.per_candidate),
        "by_gender": (tally.votes_by_gender(votes), out.by_gender),
    }
    started = []
    for name in which:
        agg, sink = aggregates[name]
        writer = (agg.writeStream.outputMode("update").option("checkpointLocation", f"{out.checkpoints}/{name}")
                  .foreachBatch(_changelog_writer(sink)))
        trig = trigger_options(available_now, interval)
        if trig:
            writer = writer.trigger(**trig)
        writer = writer.queryName(f"tally_{name}_{uuid.uuid4().hex[:8]}")
        started.append(start_with_state_partitions(spark, writer, state_partitions, conf))
    return started


def start_quarantine(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Divert unreadable vote messages to a quarantine table as they arrive.

    The quarantine is appended with Spark's file sink, exactly once per
    micro-batch.  The tally itself still counts such rows in the all-NULL group.
    """
    records = read_record_stream(spark, source)
    bad = quarantine(decode_votes(records), ["partition", "offset", "timestamp"])
    return start_parquet_append(bad, table, checkpoint, available_now, interval)


def run_tally(spark: SparkSession, source: TopicSource, out: TallyOutputs,
              which: tuple[str, ...] = ("per_candidate", "by_gender")) -> None:
    """Process everything retained in the topic, then stop; fail if either query fails."""
    await_all(start_tally(spark, source, out, available_now=True, which=which))


def changelog(spark: SparkSession, sink: TopicSink) -> DataFrame:
    """Published updates of a folder topic, with their micro-batch ids."""
    return read_committed(spark, sink.folder, schemas.RECORD_SCHEMA).selectExpr(
        "batch_id", "CAST(value AS STRING) AS value")


def final_candidate_totals(spark: SparkSession, out: TallyOutputs) -> DataFrame:
    """Latest published total per (candidate_id, candidate_name, party)."""
    updates = parse_updates(changelog(spark, out.per_candidate), schemas.CANDIDATE_TALLY_SCHEMA)
    return latest_per_group(updates, schemas.CANDIDATE_TALLY_KEYS)


def final_gender_counts(spark: SparkSession, out: TallyOutputs) -> DataFrame:
    """Latest published count per (candidate_id, candidate_name, party, voter_gender)."""
    updates = parse_updates(changelog(spark, out.by_gender), schemas.GENDER_TALLY_SCHEMA)
    return latest_per_group(updates, schemas.GENDER_TALLY_KEYS)


def start_tally_over_rows(spark: SparkSession, rows_folder: str, schema, out: TallyOutputs,
                          available_now: bool = True, interval: str | None = None,
                          state_partitions: int | None = TALLY_STATE_PARTITIONS) -> StreamingQuery:
    """The per-candidate tally over a committed table of typed vote rows, read as a stream.

    Used to chain one-vote-per-voter and the tally: the accepted rows are
    committed per micro-batch by the first job, and this query counts them.
    """
    session.configure(spark)
    rows = spark.readStream.schema(schema).option("ignoreMissingFiles", "true").parquet(rows_folder)
    agg = tally.votes_per_candidate(rows)
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out.checkpoints}/per_candidate")
              .foreachBatch(_changelog_writer(out.per_candidate)))
    trig = trigger_options(available_now, interval)
    if trig:
        writer = writer.trigger(**trig)
    return start_with_state_partitions(spark, writer, state_partitions)
