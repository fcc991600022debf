"""Batch jobs over the vote topic: decoding, quarantine, tallies and reports."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas, session
from ballotline.functions.json_fields import one_value
from ballotline.operators import arrival, first_vote, tally
from ballotline.operators.broadcast import bounded_broadcast
from ballotline.operators.constraints import stored_vote_weight
from ballotline.operators.decode import quarantine
from ballotline.plans.common import decoded_votes, table
from ballotline.functions.text import utf8_text
from ballotline.plans.sql_text import DECODED_VOTES, UTF8_TEXT
from ballotline.sinks.tables import read_committed, write_table
from ballotline.sinks.topics import TopicSink, publish
from ballotline.sources.topics import text_records

VOTE_COLUMNS = schemas.VOTE_FIELDS


def decode_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vote message as the fifteen typed fields, flagged when corrupt."""
    return decoded_votes(spark, tables_dir).select("partition", "offset", *VOTE_COLUMNS, "corrupt")


DECODE_VOTES_SQL = f"""
SELECT "partition", "offset", {", ".join(VOTE_COLUMNS)}, corrupt FROM ({DECODED_VOTES}) AS d
"""


def malformed_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote messages with a NULL, unparseable or mistyped value, with the reason.

    The quarantine is written to its own table and read back from there.
    """
    bad = quarantine(decoded_votes(spark, tables_dir), ["partition", "offset", "timestamp"])
    path = write_table(bad, session.fresh_work_dir(spark, "malformed_votes") + "/quarantine")
    return spark.read.parquet(path)


MALFORMED_VOTES_SQL = f"""
SELECT "partition", "offset", "timestamp", value_text AS raw,
       CASE WHEN value_is_null THEN 'null_value' WHEN unparseable THEN 'unparseable' ELSE 'bad_field' END AS reason
FROM ({DECODED_VOTES}) AS d
WHERE value_is_null OR corrupt
"""


def schemaless_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vote message parsed as any JSON value, unknown members kept."""
    records = text_records(table(spark, tables_dir, "vote_messages"))
    return records.select("partition", "offset", F.when(one_value(F.col("value")), F.try_parse_json("value")).alias("doc"))


def votes_per_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of vote weights per (candidate_id, candidate_name, party) over all messages."""
    votes = decoded_votes(spark, tables_dir, schemas.CANDIDATE_TALLY_KEYS + ["vote"], keep=[])
    return tally.votes_per_candidate(votes)


VOTES_PER_CANDIDATE_SQL = f"""
SELECT candidate_id, candidate_name, party, CAST(SUM(vote) AS BIGINT) AS votes
FROM ({DECODED_VOTES}) AS d
GROUP BY candidate_id, candidate_name, party
"""


def votes_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows naming a candidate, per candidate and voter gender, as SQL over the decoded votes."""
    votes = decoded_votes(spark, tables_dir, schemas.GENDER_TALLY_KEYS, keep=[])
    return tally.votes_by_gender(votes)


VOTES_BY_GENDER_SQL = f"""
SELECT candidate_id, candidate_name, party, voter_gender, COUNT(candidate_id) AS votes
FROM ({DECODED_VOTES}) AS d
GROUP BY candidate_id, candidate_name, party, voter_gender
"""


def _first_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    votes = decoded_votes(spark, tables_dir, schemas.GENDER_TALLY_KEYS + ["voter_id", "vote"])
    return first_vote.accepted_votes(votes, None, schemas.GENDER_TALLY_KEYS + ["vote"])


def tally_first_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-candidate totals counting only each voter's first message."""
    return tally.votes_per_candidate(_first_votes(spark, tables_dir))


FIRST_VOTES_SQL = f"""
SELECT * FROM ({DECODED_VOTES}) AS d
WHERE voter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY "timestamp", "partition", "offset") = 1
"""

TALLY_FIRST_VOTE_SQL = f"""
SELECT candidate_id, candidate_name, party, CAST(SUM(vote) AS BIGINT) AS votes
FROM ({FIRST_VOTES_SQL}) AS f
GROUP BY candidate_id, candidate_name, party
"""


def gender_tally_first_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate and gender counts over each voter's first message."""
    return tally.votes_by_gender(_first_votes(spark, tables_dir))


GENDER_TALLY_FIRST_VOTE_SQL = f"""
SELECT candidate_id, candidate_name, party, voter_gender, COUNT(candidate_id) AS votes
FROM ({FIRST_VOTES_SQL}) AS f
GROUP BY candidate_id, candidate_name, party, voter_gender
"""


def _published(spark: SparkSession, messages: DataFrame, topic: str) -> DataFrame:
    """Publish unkeyed messages to a fresh folder topic and read back their values."""
    sink = TopicSink(topic, folder=session.fresh_work_dir(spark, topic) + "/topic")
    publish(messages, sink, 0)
    published = read_committed(spark, sink.folder, schemas.RECORD_SCHEMA)
    return published.where(F.col("key").isNull()).select(F.col("value").cast("string").alias("value"))


def tally_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-candidate totals published as unkeyed JSON to votes_per_candidate, NULL members left out."""
    return _published(spark, tally.tally_message(votes_per_candidate(spark, tables_dir)), "votes_per_candidate")


def gender_tally_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-candidate-and-gender counts published as unkeyed JSON to votes_by_gender, NULL members left out."""
    return _published(spark, tally.tally_message(votes_by_gender(spark, tables_dir)), "votes_by_gender")


FIRST_VOTE_COLUMNS = schemas.FIRST_VOTE_COLUMNS


def _stored_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "ledger_votes").select("voter_id")


def first_vote_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first message of each voter not already in the ledger."""
    votes = decoded_votes(spark, tables_dir, [c for c in FIRST_VOTE_COLUMNS if c in VOTE_COLUMNS])
    accepted = first_vote.accepted_votes(votes, _stored_voters(spark, tables_dir), FIRST_VOTE_COLUMNS)
    return accepted.select(*FIRST_VOTE_COLUMNS)


FIRST_VOTE_WINS_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in FIRST_VOTE_COLUMNS)} FROM ({FIRST_VOTES_SQL}) AS f
WHERE voter_id NOT IN (SELECT voter_id FROM ledger_votes WHERE voter_id IS NOT NULL)
"""


ACCEPTED_VOTES_PER_CANDIDATE_SQL = f"""
SELECT candidate_id, candidate_name, party, CAST(SUM(vote) AS BIGINT) AS votes
FROM ({FIRST_VOTE_WINS_SQL}) AS a
GROUP BY candidate_id, candidate_name, party
"""


def rejected_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message one-vote-per-voter refuses, each copy counted, with the reason."""
    # The narrow decoded rows feed both the per-voter summary and the rows
    # joined back to it; keep them for the one write instead of parsing twice.
    votes = decoded_votes(spark, tables_dir, ["voter_id", "candidate_id"]).drop("value_text").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        cols = ["partition", "offset", "voter_id", "candidate_id"]
        rejected = first_vote.rejected_votes(votes, _stored_voters(spark, tables_dir), cols)
        path = write_table(rejected, session.fresh_work_dir(spark, "rejected_votes") + "/rejected")
    finally:
        votes.unpersist()
    return spark.read.parquet(path)


REJECTED_VOTES_SQL = f"""
WITH d AS ({DECODED_VOTES}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY voter_id ORDER BY "timestamp", "partition", "offset") AS rn
  FROM d WHERE voter_id IS NOT NULL
)
SELECT "partition", "offset", voter_id, candidate_id, 'no_voter' AS reason FROM d WHERE voter_id IS NULL
UNION ALL
SELECT "partition", "offset", voter_id, candidate_id,
       CASE WHEN voter_id IN (SELECT voter_id FROM ledger_votes WHERE voter_id IS NOT NULL)
            THEN 'already_stored' ELSE 'repeat' END AS reason
FROM ranked
WHERE rn > 1 OR voter_id IN (SELECT voter_id FROM ledger_votes WHERE voter_id IS NOT NULL)
"""


def ledger_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each decoded message narrowed to the four ledger columns."""
    return decoded_votes(spark, tables_dir, schemas.LEDGER_FIELDS, keep=[]).select(*schemas.LEDGER_FIELDS)


LEDGER_PROJECTION_SQL = f"""
SELECT candidate_id, voter_id, voting_time, vote FROM ({DECODED_VOTES}) AS d
"""


def late_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that arrive more than a minute behind the latest vote time seen before them."""
    # The decoded rows feed the quantile pass and the main pass; keep them
    # for the one write instead of parsing the topic twice.
    votes = decoded_votes(spark, tables_dir, ["voter_id", "candidate_id", "voting_time"]).drop("value_text").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        late = arrival.late_rows(votes, ["voter_id", "candidate_id"], delay_seconds=60)
        late = late.select("partition", "offset", "voter_id", "candidate_id", "voting_time", "lag_seconds")
        path = write_table(late, session.fresh_work_dir(spark, "late_votes") + "/late")
    finally:
        votes.unpersist()
    return spark.read.parquet(path)


LATE_VOTES_SQL = f"""
WITH d AS ({DECODED_VOTES}),
r AS (SELECT DISTINCT "timestamp", "partition", "offset", voting_time FROM d),
w AS (
  SELECT *, max(voting_time) OVER (ORDER BY "timestamp", "partition", "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM r
)
SELECT d."partition", d."offset", d.voter_id, d.candidate_id, d.voting_time,
       CAST((epoch_us(w.before) - epoch_us(d.voting_time)) // 1000000 AS BIGINT) AS lag_seconds
FROM d JOIN w ON d."timestamp" = w."timestamp" AND d."partition" = w."partition" AND d."offset" = w."offset"
WHERE d.voting_time IS NOT NULL AND w.before IS NOT NULL AND d.voting_time < w.before - INTERVAL 1 MINUTE
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, value) pairs delivered more than once, with copies and distinct records."""
    dups = arrival.duplicate_deliveries(table(spark, tables_dir, "vote_messages"))
    return dups.select(utf8_text(F.col("key")).alias("key_text"), utf8_text(F.col("value")).alias("value_text"),
                       "copies", "records", "first_timestamp", "last_timestamp")


DUPLICATE_DELIVERIES_SQL = f"""
SELECT {UTF8_TEXT.format(col="key")} AS key_text, {UTF8_TEXT.format(col="value")} AS value_text,
       COUNT(*) AS copies, COUNT(DISTINCT ("partition", "offset")) AS records,
       timezone('UTC', min("timestamp")) AS first_timestamp, timezone('UTC', max("timestamp")) AS last_timestamp
FROM vote_messages
GROUP BY key, value
HAVING COUNT(*) >= 2
"""


def default_vote_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's vote column as the table default fills it: 0 when absent, NULL when null."""
    records = text_records(table(spark, tables_dir, "vote_messages"))
    return stored_vote_weight(records, "value", ["partition", "offset"])


DEFAULT_VOTE_WEIGHT_SQL = f"""
SELECT "partition", "offset", voter_id,
       CASE WHEN json_type(value_text, '$.vote') IS NULL THEN 0
            WHEN json_type(value_text, '$.vote') IN ('UBIGINT', 'BIGINT')
            THEN try_cast(json_extract_string(value_text, '$.vote') AS INTEGER) END AS stored_vote
FROM ({DECODED_VOTES}) AS d
WHERE NOT unparseable AND NOT value_is_null
"""


def repeat_voter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voters with two or more messages: how many, over what time, for how many candidates."""
    votes = decoded_votes(spark, tables_dir, ["voter_id", "candidate_id"]).where(F.col("voter_id").isNotNull())
    first = F.min(F.struct("timestamp", "partition", "offset", "candidate_id"))
    return (votes.groupBy("voter_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("candidate_id").alias("candidates"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"),
                 first.alias("__first"))
            .where(F.col("messages") >= 2)
            .select("voter_id", "messages", "candidates", "first_timestamp", "last_timestamp",
                    F.col("__first.candidate_id").alias("first_candidate_id")))


REPEAT_VOTER_REPORT_SQL = f"""
SELECT voter_id, COUNT(*) AS messages, COUNT(DISTINCT candidate_id) AS candidates,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       arg_min_null(candidate_id, ("timestamp", "partition", "offset")) AS first_candidate_id
FROM ({DECODED_VOTES}) AS d
WHERE voter_id IS NOT NULL
GROUP BY voter_id
HAVING COUNT(*) >= 2
"""


def candidate_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate ids carried under two or more (name, party) pairs.

    Messages are counted per pair first, so names are gathered from one row per
    pair, however many messages a candidate has.
    """
    votes = decoded_votes(spark, tables_dir, ["candidate_id", "candidate_name", "party"], keep=[])
    pairs = (votes.where(F.col("candidate_id").isNotNull())
             .groupBy("candidate_id", "candidate_name", "party").agg(F.count(F.lit(1)).alias("messages")))
    variants = (pairs.groupBy("candidate_id")
                .agg(F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("__pairs"),
                     F.array_sort(F.collect_set("candidate_name")).alias("names"))
                .where(F.col("__pairs") >= 2))
    stored = bounded_broadcast(table(spark, tables_dir, "candidates")
                               .select("candidate_id", F.col("candidate_name").alias("stored_name")))
    return variants.join(stored, "candidate_id", "left").select("candidate_id", "names", "messages", "stored_name")


CANDIDATE_NAME_VARIANTS_SQL = f"""
SELECT d.candidate_id, list_sort(list_distinct(list(d.candidate_name))) AS names, COUNT(*) AS messages,
       any_value(c.candidate_name) AS stored_name
FROM ({DECODED_VOTES}) AS d LEFT JOIN candidates AS c ON c.candidate_id = d.candidate_id
WHERE d.candidate_id IS NOT NULL
GROUP BY d.candidate_id
HAVING COUNT(DISTINCT (coalesce(d.candidate_name, chr(1)), coalesce(d.party, chr(1)))) >= 2
"""


def unknown_candidate_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose candidate id is not in the candidates table, per such id."""
    votes = decoded_votes(spark, tables_dir, ["voter_id", "candidate_id", "vote"], keep=[])
    known = bounded_broadcast(table(spark, tables_dir, "candidates").select("candidate_id"))
    unknown = votes.where(F.col("candidate_id").isNotNull()).join(known, "candidate_id", "left_anti")
    return (unknown.groupBy("candidate_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("vote").cast("bigint").alias("votes"),
                 F.count_distinct("voter_id").alias("voters")))


UNKNOWN_CANDIDATE_VOTES_SQL = f"""
SELECT candidate_id, COUNT(*) AS messages, CAST(SUM(vote) AS BIGINT) AS votes, COUNT(DISTINCT voter_id) AS voters
FROM ({DECODED_VOTES}) AS d
WHERE candidate_id IS NOT NULL AND candidate_id NOT IN (SELECT candidate_id FROM candidates)
GROUP BY candidate_id
"""

# Relative standard deviation asked of the distinct-count sketch; the job
# promises 5 percent, so this leaves a wide margin.
DISTINCT_VOTERS_RSD = 0.01


def approx_distinct_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct voters per candidate id, from a HyperLogLog++ sketch per group."""
    votes = decoded_votes(spark, tables_dir, ["voter_id", "candidate_id"], keep=[])
    return (votes.where(F.col("voter_id").isNotNull())
            .groupBy("candidate_id")
            .agg(F.approx_count_distinct("voter_id", DISTINCT_VOTERS_RSD).cast("double").alias("voters_estimate")))


def ledger_tally_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate id: weights in the ledger, weights on the vote topic, and the difference."""
    ledger = (table(spark, tables_dir, "ledger_votes").groupBy("candidate_id")
              .agg(F.coalesce(F.sum("vote"), F.lit(0)).cast("bigint").alias("ledger_votes")))
    topic = (decoded_votes(spark, tables_dir, ["candidate_id", "vote"], keep=[]).groupBy("candidate_id")
             .agg(F.coalesce(F.sum("vote"), F.lit(0)).cast("bigint").alias("topic_votes")))
    joined = ledger.alias("l").join(topic.alias("t"), F.col("l.candidate_id").eqNullSafe(F.col("t.candidate_id")), "full")
    return joined.select(
        F.coalesce(F.col("l.candidate_id"), F.col("t.candidate_id")).alias("candidate_id"),
        F.coalesce(F.col("ledger_votes"), F.lit(0)).cast("bigint").alias("ledger_votes"),
        F.coalesce(F.col("topic_votes"), F.lit(0)).cast("bigint").alias("topic_votes"),
    ).withColumn("difference", F.col("topic_votes") - F.col("ledger_votes"))


LEDGER_TALLY_RECONCILIATION_SQL = f"""
WITH l AS (SELECT candidate_id, CAST(coalesce(SUM(vote), 0) AS BIGINT) AS ledger_votes FROM ledger_votes GROUP BY candidate_id),
t AS (SELECT candidate_id, CAST(coalesce(SUM(vote), 0) AS BIGINT) AS topic_votes FROM ({DECODED_VOTES}) AS d GROUP BY candidate_id)
SELECT coalesce(l.candidate_id, t.candidate_id) AS candidate_id,
       coalesce(ledger_votes, 0) AS ledger_votes, coalesce(topic_votes, 0) AS topic_votes,
       coalesce(topic_votes, 0) - coalesce(ledger_votes, 0) AS difference
FROM l FULL OUTER JOIN t ON l.candidate_id IS NOT DISTINCT FROM t.candidate_id
"""
