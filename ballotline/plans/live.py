"""Streaming jobs over the vote topic, run to the end of what the topic holds.

Each function starts the job on a fresh folder under the checkpoint root,
processes every retained record (``availableNow``), and returns what the job
published, read back from its sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotline import schemas, session
from ballotline.plans.sql_text import DECODED_VOTES, UTF8_TEXT
from ballotline.plans.votes import DISTINCT_VOTERS_RSD, VOTES_BY_GENDER_SQL, VOTES_PER_CANDIDATE_SQL
from ballotline.sinks.topics import TopicSink
from ballotline.sources.tables import table_path
from ballotline.sources.topics import TopicSource, read_record_stream, text_records
from ballotline.streaming import archive, distinct, tally as live, timeline
from ballotline.streaming.runner import await_all, start_parquet_append


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def vote_topic(tables_dir: str) -> TopicSource:
    return TopicSource(path=table_path(tables_dir, "vote_messages"), topic="voting_topic")


def read_vote_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vote topic read as a stream from its start, key and value as UTF-8 text."""
    session.configure(spark)
    work = session.fresh_work_dir(spark, "read_vote_stream")
    stream = text_records(read_record_stream(spark, vote_topic(tables_dir)))
    await_all([start_parquet_append(stream, f"{work}/records", f"{work}/checkpoint")])
    return spark.read.schema(stream.schema).parquet(f"{work}/records")


READ_VOTE_STREAM_SQL = f"""
SELECT {UTF8_TEXT.format(col="key")} AS key, {UTF8_TEXT.format(col="value")} AS value,
       topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM vote_messages
"""


def _run(spark: SparkSession, tables_dir: str, name: str, which=("per_candidate", "by_gender")) -> live.TallyOutputs:
    session.configure(spark)
    out = live.TallyOutputs.under(session.fresh_work_dir(spark, name))
    live.run_tally(spark, vote_topic(tables_dir), out, which)
    return out


def live_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tallies run as streams; the last published total per candidate group."""
    out = _run(spark, tables_dir, "live_tally")
    return live.final_candidate_totals(spark, out)


def stream_votes_per_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-candidate running total in update mode; its final state."""
    out = _run(spark, tables_dir, "stream_votes_per_candidate", ("per_candidate",))
    return live.final_candidate_totals(spark, out)


def stream_votes_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-candidate-and-gender running count in update mode; its final state."""
    out = _run(spark, tables_dir, "stream_votes_by_gender", ("by_gender",))
    return live.final_gender_counts(spark, out)


def latest_tally_from_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published per-candidate changelog read back, latest total per group."""
    out = _run(spark, tables_dir, "latest_tally_from_changelog", ("per_candidate",))
    return live.final_candidate_totals(spark, out)


def fan_out_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tallies from one decoded stream as two queries; both final states."""
    out = _run(spark, tables_dir, "fan_out_tallies")
    per_candidate = live.final_candidate_totals(spark, out).select(
        F.lit("per_candidate").alias("tally"), *schemas.CANDIDATE_TALLY_KEYS,
        F.lit(None).cast("string").alias("voter_gender"), "votes")
    by_gender = live.final_gender_counts(spark, out).select(
        F.lit("by_gender").alias("tally"), *schemas.GENDER_TALLY_KEYS, "votes")
    return per_candidate.unionByName(by_gender)


FAN_OUT_TALLIES_SQL = f"""
SELECT 'per_candidate' AS tally, candidate_id, candidate_name, party, NULL AS voter_gender, votes
FROM ({VOTES_PER_CANDIDATE_SQL}) AS a
UNION ALL
SELECT 'by_gender' AS tally, candidate_id, candidate_name, party, voter_gender, votes
FROM ({VOTES_BY_GENDER_SQL}) AS b
"""


def tally_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update both tallies published, with topic and micro-batch id."""
    out = _run(spark, tables_dir, "tally_changelog")
    a = live.changelog(spark, out.per_candidate).select(F.lit("votes_per_candidate").alias("topic"), "batch_id", "value")
    b = live.changelog(spark, out.by_gender).select(F.lit("votes_by_gender").alias("topic"), "batch_id", "value")
    return a.unionByName(b)


def stream_malformed_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable vote messages diverted to a quarantine table as they arrive."""
    session.configure(spark)
    work = session.fresh_work_dir(spark, "stream_malformed_votes")
    q = live.start_quarantine(spark, vote_topic(tables_dir), f"{work}/quarantine", f"{work}/checkpoint")
    await_all([q])
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{work}/quarantine")


def stream_late_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late votes flagged per micro-batch as the vote stream arrives."""
    from ballotline.streaming import late

    session.configure(spark)
    out = late.LateOutputs.under(session.fresh_work_dir(spark, "stream_late_votes"))
    await_all([late.start_late_votes(spark, vote_topic(tables_dir), out)])
    return out.late.read(spark).drop("batch_id")


def stream_approx_distinct_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running distinct-voter estimates per candidate id; the last one published per group."""
    session.configure(spark)
    work = session.fresh_work_dir(spark, "stream_approx_distinct_voters")
    sink = TopicSink("distinct_voters", folder=f"{work}/topic")
    q = distinct.start_estimates(spark, vote_topic(tables_dir), sink, f"{work}/checkpoint", DISTINCT_VOTERS_RSD)
    await_all([q])
    return distinct.final_estimates(spark, sink)


def stream_votes_over_time(spark: SparkSession, tables_dir: str, window: str = timeline.WINDOW) -> DataFrame:
    """Votes per candidate in each quarter hour of voting time, with running totals, late votes included."""
    session.configure(spark)
    work = session.fresh_work_dir(spark, "stream_votes_over_time")
    sink = TopicSink("votes_over_time", folder=f"{work}/topic")
    await_all([timeline.start_timeline(spark, vote_topic(tables_dir), sink, f"{work}/checkpoint", window)])
    return timeline.timeline(spark, sink)


STREAM_VOTES_OVER_TIME_SQL = f"""
SELECT window_start, candidate_id, votes,
       CAST(SUM(votes) OVER (PARTITION BY candidate_id ORDER BY window_start) AS BIGINT) AS total
FROM (
  SELECT time_bucket(INTERVAL 15 MINUTE, voting_time) AS window_start, candidate_id,
         CAST(coalesce(SUM(vote), 0) AS BIGINT) AS votes
  FROM ({DECODED_VOTES}) AS d
  WHERE voting_time IS NOT NULL AND candidate_id IS NOT NULL
  GROUP BY ALL
) AS w
"""


def archive_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics archived as they arrive, one row per record, in a table split by topic and day."""
    session.configure(spark)
    work = session.fresh_work_dir(spark, "archive_topics")
    kept = archive.archive_table(f"{work}/records")
    topics = [TopicSource(path=table_path(tables_dir, name)) for name in ("voter_messages", "vote_messages")]
    await_all([archive.start_archive(spark, topics, kept, f"{work}/checkpoint")])
    return kept.read(spark).select(*archive.ARCHIVE_FIELDS)


ARCHIVE_TOPICS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       "timestampType", key, value, CAST(timezone('UTC', "timestamp") AS DATE) AS day
FROM (SELECT * FROM voter_messages UNION ALL BY NAME SELECT * FROM vote_messages) AS r
"""
