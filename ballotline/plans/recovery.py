"""Recovery runs: a job is stopped and restarted, or gets a batch twice, over a topic landed in portions.

Each run returns what the job published or stored, which must equal an
uninterrupted run.  They rehearse a failure on a copy of the production topics
before an election, and restore the stored tables from the topics after one.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas, session
from ballotline.operators.decode import decode_voters
from ballotline.operators.enrich import CandidateSnapshot
from ballotline.operators.first_vote import first_rows
from ballotline.plans.common import decoded_voters, decoded_votes, table
from ballotline.plans.sql_text import DECODED_VOTERS, DECODED_VOTES
from ballotline.plans.votes import FIRST_VOTES_SQL, VOTES_PER_CANDIDATE_SQL
from ballotline.sinks.index import IndexSettings
from ballotline.sources.topics import TopicSource
from ballotline.streaming import index, record, register, tally as live

# Where a topic is cut: this fraction of the way from its first to its last
# record time.  Both the Spark run and the SQL use the same rule.
CUT_FRACTION = 0.5


def _cut(records: DataFrame, fraction: float):
    lo, hi = records.select(F.min("timestamp"), F.max("timestamp")).first()
    return lo + (hi - lo) * fraction


def _land(records: DataFrame, folder: str, name: str) -> str:
    path = f"{folder}/{name}"
    records.write.parquet(path)
    return path


def restart_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tally the first half of the topic, stop, land the rest, resume from the checkpoints."""
    session.configure(spark)
    root = session.fresh_work_dir(spark, "restart_tally")
    records = table(spark, tables_dir, "vote_messages")
    cut = _cut(records, CUT_FRACTION)
    topic = f"{root}/landed"
    _land(records.where(F.col("timestamp") < F.lit(cut)), topic, "portion=0")
    out = live.TallyOutputs.under(root)
    source = TopicSource(path=topic, topic="voting_topic")
    live.run_tally(spark, source, out)
    _land(records.where(F.col("timestamp") >= F.lit(cut)), topic, "portion=1")
    live.run_tally(spark, source, out)
    return live.final_candidate_totals(spark, out)


RESTART_TALLY_SQL = VOTES_PER_CANDIDATE_SQL


def restart_record_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record votes from the first half of the voter topic, stop, land the rest, resume."""
    session.configure(spark)
    root = session.fresh_work_dir(spark, "restart_record_votes")
    records = table(spark, tables_dir, "voter_messages")
    cut = _cut(records, CUT_FRACTION)
    topic = f"{root}/landed"
    _land(records.where(F.col("timestamp") < F.lit(cut)), topic, "portion=0")
    out = record.outputs_under(root, table(spark, tables_dir, "ledger_votes"))
    candidates = table(spark, tables_dir, "candidates")
    source = TopicSource(path=topic, topic="voters_topic")
    record.run_recording(spark, source, candidates, out)
    _land(records.where(F.col("timestamp") >= F.lit(cut)), topic, "portion=1")
    record.run_recording(spark, source, candidates, out)
    return out.ledger.added_rows(spark)


def replay_ledger_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record votes, then deliver the first micro-batch to the ledger writer again."""
    session.configure(spark)
    root = session.fresh_work_dir(spark, "replay_ledger_batch")
    topic = f"{root}/landed"
    records = table(spark, tables_dir, "voter_messages")
    _land(records, topic, "portion=0")
    out = record.outputs_under(root, table(spark, tables_dir, "ledger_votes"))
    candidates = table(spark, tables_dir, "candidates")
    record.run_recording(spark, TopicSource(path=topic), candidates, out)
    before = out.ledger.added_rows(spark).count()
    batch = decode_voters(spark.read.parquet(f"{topic}/portion=0"), keep=record.RECORD_COORDINATES)
    record.record_batch(batch, 0, CandidateSnapshot.take(candidates), out)
    after = out.ledger.added_rows(spark)
    if after.count() != before:
        raise AssertionError("a replayed batch changed the ledger")
    return after


def replay_index_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the tally changelog with document ids on, then deliver batch 0 again."""
    session.configure(spark)
    root = session.fresh_work_dir(spark, "replay_index_batch")
    tallies = live.TallyOutputs.under(root)
    records = table(spark, tables_dir, "vote_messages")
    cut = _cut(records, CUT_FRACTION)
    topic = f"{root}/landed"
    _land(records.where(F.col("timestamp") < F.lit(cut)), topic, "portion=0")
    _land(records.where(F.col("timestamp") >= F.lit(cut)), topic, "portion=1")
    live.run_tally(spark, TopicSource(path=topic, topic="voting_topic", max_files_per_trigger=1), tallies,
                   ("per_candidate",))
    out = index.IndexOutputs.under(root, IndexSettings(document_ids=True))
    index.run_index(spark, tallies.per_candidate, out)
    first = (spark.read.parquet(f"{tallies.per_candidate.folder}/batch_id=0")
             .select(F.col("value").cast("string").alias("value"), "offset"))
    index.index_batch(first, 0, out)
    # Also as a search engine would see a duplicated bulk request: the same
    # documents written again under a new batch id must change nothing.
    out.documents.commit(index.documents(first, out.settings), 10_000)
    return index.read_index(spark, out)


REPLAY_INDEX_BATCH_SQL = VOTES_PER_CANDIDATE_SQL


def replay_from_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a new tally from the earliest record of a topic that landed as two files."""
    session.configure(spark)
    root = session.fresh_work_dir(spark, "replay_from_earliest")
    records = table(spark, tables_dir, "vote_messages")
    cut = _cut(records, CUT_FRACTION)
    topic = f"{root}/landed"
    _land(records.where(F.col("timestamp") < F.lit(cut)), topic, "portion=0")
    _land(records.where(F.col("timestamp") >= F.lit(cut)), topic, "portion=1")
    out = live.TallyOutputs.under(root)
    live.run_tally(spark, TopicSource(path=topic, topic="voting_topic"), out, ("per_candidate",))
    return live.final_candidate_totals(spark, out)


REPLAY_FROM_EARLIEST_SQL = VOTES_PER_CANDIDATE_SQL


def restored(voter_records: DataFrame, vote_records: DataFrame) -> dict[str, DataFrame]:
    """The voters, votes and candidates tables as the decoded records of both topics tell them.

    A voter's details come together from one record: a readable one before a
    corrupt one, then the earliest, the voter topic first.  A voter's vote is the
    first one that arrived.
    """
    order = ["corrupt", "timestamp", "from_votes", "partition", "offset"]
    told = (voter_records.withColumn("from_votes", F.lit(False)).select(*order, *schemas.VOTER_FIELDS)
            .unionByName(vote_records.withColumn("from_votes", F.lit(True)).select(*order, *schemas.VOTER_FIELDS)))
    votes = first_rows(vote_records, "voter_id", schemas.ARRIVAL_ORDER, schemas.LEDGER_FIELDS)
    candidates = first_rows(vote_records, "candidate_id", ["corrupt", *schemas.ARRIVAL_ORDER], schemas.CANDIDATE_FIELDS)
    return {"voters": first_rows(told, "voter_id", order, schemas.VOTER_FIELDS).select(*schemas.VOTER_FIELDS),
            "votes": votes.select(*schemas.LEDGER_FIELDS), "candidates": candidates.select(*schemas.CANDIDATE_FIELDS)}


def restore_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the election's tables from the two topics; returns each restored voter with the restored vote."""
    session.configure(spark)
    root = session.fresh_work_dir(spark, "restore_tables")
    database = session.database_of(root)
    register.create_tables(spark, root, database)
    votes = decoded_votes(spark, tables_dir).drop("value_text").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, rows in restored(decoded_voters(spark, tables_dir), votes).items():
            rows.write.insertInto(f"{database}.{name}")
    finally:
        votes.unpersist()
    cast = spark.table(f"{database}.votes").withColumn("cast", F.lit(True))
    return spark.table(f"{database}.voters").join(cast, "voter_id", "left").select(
        *schemas.VOTER_FIELDS, F.col("cast").isNotNull().alias("voted"), "candidate_id", "voting_time", "vote")


RESTORE_TABLES_SQL = f"""
WITH t AS (
  SELECT corrupt, "timestamp", false AS from_votes, "partition", "offset", {", ".join(schemas.VOTER_FIELDS)}
  FROM ({DECODED_VOTERS}) AS a
  UNION ALL
  SELECT corrupt, "timestamp", true, "partition", "offset", {", ".join(schemas.VOTER_FIELDS)} FROM ({DECODED_VOTES}) AS b
),
v AS (
  SELECT * FROM t WHERE voter_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY corrupt, "timestamp", from_votes, "partition", "offset") = 1
)
SELECT {", ".join("v." + c for c in schemas.VOTER_FIELDS)}, f.voter_id IS NOT NULL AS voted, f.candidate_id, f.voting_time, f.vote
FROM v LEFT JOIN ({FIRST_VOTES_SQL}) AS f ON f.voter_id = v.voter_id
"""
