"""Batch jobs over the stored ballot ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas, session
from ballotline.operators.broadcast import bounded_broadcast
from ballotline.operators.decode import decode_votes
from ballotline.plans.common import decoded_votes, table
from ballotline.plans.results import STORED_PER_VOTER_SQL
from ballotline.plans.sql_text import DECODED_VOTES
from ballotline.sinks.topics import TopicSink
from ballotline.streaming.repair import missing_votes, republish_missing


def ledger_votes_per_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows and vote weight per candidate id, with the candidate's name and party."""
    ledger = (table(spark, tables_dir, "ledger_votes").groupBy("candidate_id")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("vote").cast("bigint").alias("votes")))
    names = bounded_broadcast(table(spark, tables_dir, "candidates").select("candidate_id", "candidate_name", "party"))
    return ledger.join(names, "candidate_id", "left").select("candidate_id", "candidate_name", "party", "rows", "votes")


LEDGER_VOTES_PER_CANDIDATE_SQL = """
SELECT l.candidate_id, c.candidate_name, c.party, l.rows, l.votes
FROM (SELECT candidate_id, COUNT(*) AS rows, CAST(SUM(vote) AS BIGINT) AS votes FROM ledger_votes GROUP BY candidate_id) AS l
LEFT JOIN candidates AS c ON c.candidate_id = l.candidate_id
"""


def ledger_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose voter is not registered or whose candidate is unknown.

    The voters table grows with the electorate, so it is joined by a shuffle
    on voter_id (never broadcast); the candidates are broadcast after a size check.
    """
    ledger = table(spark, tables_dir, "ledger_votes")
    voters = table(spark, tables_dir, "registered_voters").select("voter_id").withColumn("__voter", F.lit(True))
    known = bounded_broadcast(table(spark, tables_dir, "candidates").select("candidate_id")
                              .withColumn("__candidate", F.lit(True)))
    flagged = ledger.join(voters, "voter_id", "left").join(known, "candidate_id", "left")
    out = flagged.select(
        "candidate_id", "voter_id", "voting_time", "vote",
        F.col("__voter").isNull().alias("unknown_voter"),
        F.col("__candidate").isNull().alias("unknown_candidate"))
    return out.where(F.col("unknown_voter") | F.col("unknown_candidate"))


LEDGER_ORPHANS_SQL = """
SELECT l.candidate_id, l.voter_id, timezone('UTC', l.voting_time) AS voting_time, l.vote,
       l.voter_id IS NULL OR l.voter_id NOT IN (SELECT voter_id FROM registered_voters) AS unknown_voter,
       l.candidate_id IS NULL OR l.candidate_id NOT IN (SELECT candidate_id FROM candidates) AS unknown_candidate
FROM ledger_votes AS l
WHERE l.voter_id IS NULL OR l.voter_id NOT IN (SELECT voter_id FROM registered_voters)
   OR l.candidate_id IS NULL OR l.candidate_id NOT IN (SELECT candidate_id FROM candidates)
"""


def republish_missing_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored votes that never reached the vote topic; returns them read back from the topic."""
    session.configure(spark)
    missing = missing_votes(table(spark, tables_dir, "ledger_votes"), decoded_votes(spark, tables_dir, ["voter_id"], keep=[]),
                            table(spark, tables_dir, "registered_voters"), table(spark, tables_dir, "candidates"))
    sink = TopicSink("voting_topic", folder=session.fresh_work_dir(spark, "republish_missing_votes") + "/voting_topic")
    republish_missing(missing, sink)
    return decode_votes(spark.read.schema(schemas.RECORD_SCHEMA).parquet(sink.folder)).select(*schemas.VOTE_FIELDS)


REPUBLISH_MISSING_VOTES_SQL = f"""
SELECT s.voter_id, v.voter_name, v.voter_age, v.voter_gender, v.email, v.phone, v.address,
       s.candidate_id, c.candidate_name, c.candidate_age, c.candidate_gender, c.party, c.image_url,
       date_trunc('second', timezone('UTC', s.voting_time)) AS voting_time, s.vote
FROM ({STORED_PER_VOTER_SQL}) AS s
LEFT JOIN registered_voters AS v ON v.voter_id = s.voter_id
LEFT JOIN candidates AS c ON c.candidate_id = s.candidate_id
WHERE s.voter_id NOT IN (SELECT voter_id FROM ({DECODED_VOTES}) AS d WHERE voter_id IS NOT NULL)
"""


def switched_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored votes that the vote topic carries, but only for other candidates.

    Messages are reduced to one row per voter and candidate before they meet the ledger.
    """
    messages = decoded_votes(spark, tables_dir, ["voter_id", "candidate_id"], keep=[])
    published = messages.where(F.col("voter_id").isNotNull()).groupBy("voter_id").agg(
        F.sort_array(F.collect_set("candidate_id")).alias("published"),
        F.bool_or(F.col("candidate_id").isNull()).alias("unnamed"))
    same = F.when(F.col("candidate_id").isNull(), F.col("unnamed")).otherwise(F.array_contains("published", F.col("candidate_id")))
    return (table(spark, tables_dir, "ledger_votes").join(published, "voter_id").where(~same)
            .select("voter_id", "candidate_id", "voting_time", "published"))


SWITCHED_VOTES_SQL = f"""
WITH d AS (SELECT voter_id, candidate_id FROM ({DECODED_VOTES}) AS m WHERE voter_id IS NOT NULL)
SELECT l.voter_id, l.candidate_id, timezone('UTC', l.voting_time) AS voting_time,
       coalesce((SELECT list(DISTINCT d.candidate_id ORDER BY d.candidate_id) FROM d
                 WHERE d.voter_id = l.voter_id AND d.candidate_id IS NOT NULL), []) AS published
FROM ledger_votes AS l
WHERE l.voter_id IN (SELECT voter_id FROM d)
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.voter_id = l.voter_id AND d.candidate_id IS NOT DISTINCT FROM l.candidate_id)
"""
