"""The election's result, by candidate and by state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotline.functions.text import state_and_country
from ballotline.operators.broadcast import bounded_broadcast
from ballotline.operators.counted import counted_votes
from ballotline.plans.common import decoded_votes, table
from ballotline.plans.votes import FIRST_VOTE_WINS_SQL


def _counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counted_votes(table(spark, tables_dir, "ledger_votes"),
                         decoded_votes(spark, tables_dir, ["voter_id", "candidate_id", "vote"]))


# The ledger row that counts for each voter.
STORED_PER_VOTER_SQL = """
SELECT candidate_id, voter_id, voting_time, vote FROM ledger_votes WHERE voter_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY voter_id ORDER BY voting_time NULLS LAST, candidate_id NULLS LAST, vote NULLS LAST) = 1
"""

COUNTED_VOTES_SQL = f"""
SELECT voter_id, candidate_id, vote FROM ({STORED_PER_VOTER_SQL}) AS s
UNION ALL SELECT voter_id, candidate_id, vote FROM ledger_votes WHERE voter_id IS NULL
UNION ALL SELECT voter_id, candidate_id, vote FROM ({FIRST_VOTE_WINS_SQL}) AS f
"""


def election_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's votes, share and place, counting one vote per voter over the ledger and the vote topic.

    Equal totals share a place.  Votes for ids outside the ballot count for nobody.
    """
    totals = _counted(spark, tables_dir).groupBy("candidate_id").agg(F.sum("vote").alias("votes"))
    ballot = table(spark, tables_dir, "candidates").select("candidate_id", "candidate_name", "party")
    result = ballot.join(totals, "candidate_id", "left").withColumn("votes", F.coalesce("votes", F.lit(0)).cast("bigint"))
    # The windows see one row per candidate.
    everyone = F.sum("votes").over(Window.partitionBy())
    return result.select("candidate_id", "candidate_name", "party", "votes",
                         F.try_divide(F.col("votes").cast("double"), everyone.cast("double")).alias("share"),
                         F.rank().over(Window.orderBy(F.desc("votes"))).alias("place"))


ELECTION_RESULT_SQL = f"""
SELECT candidate_id, candidate_name, party, votes,
       CAST(votes AS DOUBLE) / nullif(SUM(votes) OVER (), 0) AS share,
       CAST(rank() OVER (ORDER BY votes DESC) AS INTEGER) AS place
FROM (
  SELECT c.candidate_id, c.candidate_name, c.party, CAST(coalesce(t.votes, 0) AS BIGINT) AS votes
  FROM candidates AS c
  LEFT JOIN (SELECT candidate_id, SUM(vote) AS votes FROM ({COUNTED_VOTES_SQL}) AS v GROUP BY candidate_id) AS t
    ON t.candidate_id = c.candidate_id
) AS r
"""


def results_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turnout and the leading candidates in every state where registered voters live; a tie lists all leaders.

    Rows are summed per state and candidate first, so a large state is one row
    per candidate when its leaders are sought.
    """
    state, country = state_and_country(F.col("address"))
    voters = table(spark, tables_dir, "registered_voters").select(
        "voter_id", country.alias("country"), state.alias("state"))
    cast = _counted(spark, tables_dir).where(F.col("voter_id").isNotNull()).withColumn("voted", F.lit(1))
    per_candidate = voters.join(cast, "voter_id", "left").groupBy("country", "state", "candidate_id").agg(
        F.count(F.lit(1)).alias("registered"), F.count("voted").alias("voted"),
        F.coalesce(F.sum("vote"), F.lit(0)).alias("votes"))
    ballot = bounded_broadcast(table(spark, tables_dir, "candidates").select("candidate_id").withColumn("stands", F.lit(True)))
    standing = F.when(F.col("stands"), F.struct("candidate_id", "votes"))
    by_state = per_candidate.join(ballot, "candidate_id", "left").groupBy("country", "state").agg(
        F.sum("registered").alias("registered"), F.sum("voted").alias("voted"),
        F.greatest(F.max(F.when(F.col("stands"), F.col("votes"))), F.lit(0)).alias("leader_votes"),
        F.collect_list(standing).alias("standing"))
    leading = F.filter("standing", lambda c: (c["votes"] == F.col("leader_votes")) & (F.col("leader_votes") > 0))
    return by_state.select("country", "state", "registered", "voted",
                           (F.col("voted") / F.col("registered")).alias("turnout"),
                           F.sort_array(F.transform(leading, lambda c: c["candidate_id"])).alias("leaders"),
                           F.col("leader_votes").cast("bigint").alias("leader_votes"))


RESULTS_BY_STATE_SQL = f"""
WITH v AS (
  SELECT voter_id, CASE WHEN len(parts) >= 4 THEN parts[-1] END AS country, CASE WHEN len(parts) >= 4 THEN parts[-2] END AS state
  FROM (SELECT voter_id, string_split(address, ', ') AS parts FROM registered_voters) AS a
),
j AS (
  SELECT v.country, v.state, c.candidate_id, c.vote, c.voter_id IS NOT NULL AS voted
  FROM v LEFT JOIN ({COUNTED_VOTES_SQL}) AS c ON c.voter_id = v.voter_id
),
s AS (SELECT country, state, COUNT(*) AS registered, COUNT(*) FILTER (voted) AS voted FROM j GROUP BY ALL),
p AS (
  SELECT country, state, candidate_id, CAST(SUM(vote) AS BIGINT) AS votes FROM j
  WHERE candidate_id IN (SELECT candidate_id FROM candidates) GROUP BY ALL
),
m AS (SELECT country, state, max(votes) AS votes FROM p GROUP BY ALL)
SELECT s.country, s.state, s.registered, s.voted, s.voted / s.registered AS turnout,
       coalesce((SELECT list(p.candidate_id ORDER BY p.candidate_id) FROM p
                 WHERE p.country IS NOT DISTINCT FROM s.country AND p.state IS NOT DISTINCT FROM s.state
                   AND p.votes = m.votes AND m.votes > 0), []) AS leaders,
       greatest(coalesce(m.votes, 0), 0) AS leader_votes
FROM s LEFT JOIN m ON m.country IS NOT DISTINCT FROM s.country AND m.state IS NOT DISTINCT FROM s.state
"""
