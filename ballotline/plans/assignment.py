"""Batch jobs that assign candidates to voters and build vote records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.operators.enrich import CandidateSnapshot, stamp
from ballotline.plans.common import decoded_voters, table
from ballotline.plans.sql_text import DECODED_VOTERS

# The clock used when a stamp is checked: 2026-11-03 12:00:00.750 UTC.
CHECK_CLOCK = dt.datetime(2026, 11, 3, 12, 0, 0, 750000, tzinfo=dt.timezone.utc)


def snapshot(spark: SparkSession, tables_dir: str) -> CandidateSnapshot:
    return CandidateSnapshot.take(table(spark, tables_dir, "candidates"))


def assign_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate per distinct voter on the voter topic, by the seeded md5 slot."""
    snap = snapshot(spark, tables_dir)
    voters = decoded_voters(spark, tables_dir, keep=[]).where(F.col("voter_id").isNotNull()).select("voter_id").distinct()
    return snap.assign(voters).select("voter_id", "slot", "candidate_id")


SLOT_SQL = "CAST(CAST(('0x' || substr(md5('42:' || voter_id), 1, 8)) AS BIGINT) % (SELECT COUNT(*) FROM candidates) AS INTEGER)"
NUMBERED_CANDIDATES_SQL = "SELECT *, CAST(row_number() OVER (ORDER BY candidate_id) - 1 AS INTEGER) AS slot FROM candidates"


def _assign_sql(source: str) -> str:
    return f"""
SELECT v.voter_id, v.slot, c.candidate_id
FROM (SELECT voter_id, {SLOT_SQL} AS slot FROM ({source}) AS s) AS v
JOIN ({NUMBERED_CANDIDATES_SQL}) AS c ON c.slot = v.slot
"""


ASSIGN_CANDIDATES_SQL = _assign_sql(f"SELECT DISTINCT voter_id FROM ({DECODED_VOTERS}) AS d WHERE voter_id IS NOT NULL")


def voters_per_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored voters per assigned candidate, including candidates with none."""
    snap = snapshot(spark, tables_dir)
    voters = table(spark, tables_dir, "registered_voters").select("voter_id")
    counts = snap.assign(voters).groupBy("slot").agg(F.count(F.lit(1)).alias("voters"))
    slots = snap.as_dataframe(spark).select("candidate_id", "slot")
    return (F.broadcast(slots) if snap.rows is not None else slots).join(counts, "slot", "left").select(
        "candidate_id", "slot", F.coalesce(F.col("voters"), F.lit(0)).cast("bigint").alias("voters"))


VOTERS_PER_SLOT_SQL = f"""
SELECT c.candidate_id, c.slot, COUNT(v.voter_id) AS voters
FROM ({NUMBERED_CANDIDATES_SQL}) AS c
LEFT JOIN (SELECT voter_id, {SLOT_SQL} AS slot FROM registered_voters) AS v ON v.slot = c.slot
GROUP BY c.candidate_id, c.slot
"""

ENRICHED_COLUMNS = ["partition", "offset"] + schemas.VOTER_FIELDS + schemas.CANDIDATE_FIELDS


def enrich_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each voter record with a voter_id, merged with its assigned candidate's columns."""
    snap = snapshot(spark, tables_dir)
    voters = decoded_voters(spark, tables_dir).where(F.col("voter_id").isNotNull())
    return snap.enrich(voters).select(*ENRICHED_COLUMNS)


ENRICH_VOTES_SQL = f"""
SELECT d."partition", d."offset", d.voter_id, d.voter_name, d.voter_age, d.voter_gender, d.email, d.phone, d.address,
       c.candidate_id, c.candidate_name, c.candidate_age, c.candidate_gender, c.party, c.image_url
FROM (SELECT *, {SLOT_SQL} AS slot FROM ({DECODED_VOTERS}) AS x WHERE voter_id IS NOT NULL) AS d
JOIN ({NUMBERED_CANDIDATES_SQL}) AS c ON c.slot = d.slot
"""


def stamp_votes(spark: SparkSession, tables_dir: str, now: dt.datetime = CHECK_CLOCK) -> DataFrame:
    """Enriched records stamped with the vote time from the clock ``now`` and a weight of 1."""
    enriched = enrich_votes(spark, tables_dir)
    stamped = stamp(enriched, F.lit(now).cast("timestamp"))
    return stamped.select("partition", "offset", "voter_id", "candidate_id", "voting_time", "voting_time_text", "vote")


STAMP_VOTES_SQL = f"""
SELECT "partition", "offset", voter_id, candidate_id, TIMESTAMP '2026-11-03 12:00:00' AS voting_time,
       '2026-11-03 12:00:00' AS voting_time_text, 1 AS vote
FROM ({ENRICH_VOTES_SQL}) AS e
"""


def candidates_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored candidate as a JSON object of its six columns, NULLs written."""
    c = table(spark, tables_dir, "candidates")
    doc = F.to_json(F.struct(*[F.col(f) for f in schemas.CANDIDATE_FIELDS]), {"ignoreNullFields": "false"})
    return c.select("candidate_id", doc.alias("doc"))


CANDIDATES_AS_JSON_SQL = """
SELECT candidate_id, json_object('candidate_id', candidate_id, 'candidate_name', candidate_name,
       'candidate_age', candidate_age, 'candidate_gender', candidate_gender, 'party', party,
       'image_url', image_url)::VARCHAR AS doc
FROM candidates
"""
