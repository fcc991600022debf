"""Vote recording jobs, run to the end of the voter topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas, session
from ballotline.operators.enrich import CandidateSnapshot
from ballotline.plans.common import table
from ballotline.sinks.tables import read_committed
from ballotline.sources.tables import table_path
from ballotline.sources.topics import TopicSource, read_record_stream
from ballotline.operators.decode import decode_voters
from ballotline.streaming import first_vote, record
from ballotline.streaming.runner import await_all, start_parquet_append


def voter_topic(tables_dir: str) -> TopicSource:
    return TopicSource(path=table_path(tables_dir, "voter_messages"), topic="voters_topic")


def vote_topic(tables_dir: str) -> TopicSource:
    return TopicSource(path=table_path(tables_dir, "vote_messages"), topic="voting_topic")


def run_record_votes(spark: SparkSession, tables_dir: str, name: str = "record_votes") -> record.RecordingOutputs:
    """Record votes from the whole voter topic against the stored ledger."""
    session.configure(spark)
    out = record.outputs_under(session.fresh_work_dir(spark, name), table(spark, tables_dir, "ledger_votes"))
    record.run_recording(spark, voter_topic(tables_dir), table(spark, tables_dir, "candidates"), out)
    return out


def record_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows the run appended: one per accepted voter."""
    out = run_record_votes(spark, tables_dir)
    return out.ledger.added_rows(spark)


def ledger_after_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ledger after recording: stored rows, then the appended rows."""
    out = run_record_votes(spark, tables_dir, "ledger_after_run")
    return out.ledger.rows(spark)


def store_then_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vote messages published for the stored votes, read back from the topic."""
    out = run_record_votes(spark, tables_dir, "store_then_publish")
    published = read_committed(spark, out.votes.folder, schemas.RECORD_SCHEMA)
    value = F.col("value").cast("string")
    return published.select(
        F.col("key").cast("string").alias("key"),
        F.get_json_object(value, "$.voter_id").alias("voter_id"),
        F.get_json_object(value, "$.candidate_id").alias("candidate_id"),
        value.alias("value"))


def rejected_voter_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter-topic records vote recording refused, with the reason."""
    out = run_record_votes(spark, tables_dir, "rejected_voter_records")
    return out.rejects.read(spark).drop("batch_id")


def stream_first_vote_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One vote per voter enforced on the vote stream, across micro-batches."""
    session.configure(spark)
    out = first_vote.FirstVoteOutputs.under(session.fresh_work_dir(spark, "stream_first_vote_wins"),
                                        table(spark, tables_dir, "ledger_votes"))
    await_all([first_vote.start_first_vote(spark, vote_topic(tables_dir), out)])
    return out.accepted.read(spark).select(*first_vote.FIRST_VOTE_COLUMNS)


def stream_tally_first_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-candidate totals of the votes one-vote-per-voter accepts, as two chained streams.

    The first stream commits each voter's accepted vote; the second reads
    the committed votes as a stream and keeps the running totals, so repeat
    and duplicate messages never reach the tally.
    """
    from ballotline.streaming import tally as live

    session.configure(spark)
    root = session.fresh_work_dir(spark, "stream_tally_first_vote")
    out = first_vote.FirstVoteOutputs.under(root, table(spark, tables_dir, "ledger_votes"))
    await_all([first_vote.start_first_vote(spark, vote_topic(tables_dir), out)])
    tallies = live.TallyOutputs.under(root)
    await_all([live.start_tally_over_rows(spark, out.accepted.folder, out.accepted.schema, tallies)])
    return live.final_candidate_totals(spark, tallies)


def stream_enrich_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The voter stream merged with assigned candidates from a snapshot taken at start."""
    session.configure(spark)
    work = session.fresh_work_dir(spark, "stream_enrich_votes")
    snapshot = CandidateSnapshot.take_once(table(spark, tables_dir, "candidates"), f"{work}/candidates_snapshot")
    voters = decode_voters(read_record_stream(spark, voter_topic(tables_dir)))
    enriched = snapshot.enrich(voters.where(F.col("voter_id").isNotNull()))
    columns = ["partition", "offset"] + schemas.VOTER_FIELDS + schemas.CANDIDATE_FIELDS
    selected = enriched.select(*columns)
    await_all([start_parquet_append(selected, f"{work}/enriched", f"{work}/checkpoint")])
    return spark.read.schema(selected.schema).parquet(f"{work}/enriched")
