"""The whole election in one run: register, record, tally, index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas, session
from ballotline.plans.assignment import NUMBERED_CANDIDATES_SQL, SLOT_SQL
from ballotline.plans.common import table
from ballotline.plans.registration import REGISTER_VOTERS_SQL
from ballotline.plans.sql_text import DECODED_VOTERS
from ballotline.sources.tables import table_path
from ballotline.sources.topics import TopicSource
from ballotline.streaming import index, record, register as reg, tally as live
from ballotline.streaming.ledger import CommittedTable


class ReconciliationError(RuntimeError):
    """Indexed totals disagree with the votes the run stored."""


def end_to_end_election(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every stage in turn and return the final indexed totals per candidate.

    1. registration appends new voters and publishes them to the voter topic,
       after the records already landed there;
    2. vote recording reads the whole voter topic and stores and publishes
       one vote per accepted voter;
    3. the live tally reads the votes this run published;
    4. indexing copies the per-candidate updates with document ids on.

    The indexed totals are checked against the ledger rows the run added
    before they are returned.
    """
    session.configure(spark)
    root = session.fresh_work_dir(spark, "end_to_end_election")
    fetches = table(spark, tables_dir, "profile_responses")
    candidates = table(spark, tables_dir, "candidates")

    registration = reg.RegistrationOutputs.under(root, table(spark, tables_dir, "registered_voters"))
    reg.run_registration_stream(spark, table_path(tables_dir, "profile_responses"), registration)
    seeded = reg.seed_if_empty(spark, candidates, fetches,
                               CommittedTable(f"{root}/candidates", schemas.CANDIDATE_SCHEMA))
    ballot = candidates.unionByName(seeded)

    recording = record.outputs_under(root, table(spark, tables_dir, "ledger_votes"))
    voter_topic = [TopicSource(path=table_path(tables_dir, "voter_messages"), topic="voters_topic"),
                   TopicSource(path=registration.topic.folder, topic="voters_topic")]
    record.run_recording(spark, voter_topic, ballot, recording)

    tallies = live.TallyOutputs.under(root)
    live.run_tally(spark, TopicSource(path=recording.votes.folder, topic="voting_topic"), tallies)

    indexed = index.IndexOutputs.under(root)
    index.run_index(spark, tallies.per_candidate, indexed)

    totals = index.read_index(spark, indexed)
    stored = (recording.ledger.added_rows(spark).groupBy("candidate_id")
              .agg(F.count(F.lit(1)).alias("stored_votes")))
    mismatched = (totals.join(stored, "candidate_id", "full")
                  .where(~F.coalesce(F.col("votes"), F.lit(0)).eqNullSafe(F.coalesce(F.col("stored_votes"), F.lit(0))))
                  .count())
    if mismatched:
        raise ReconciliationError(f"{mismatched} candidates' indexed totals differ from the stored votes")
    return totals.select(*schemas.CANDIDATE_TALLY_KEYS, "votes")


END_TO_END_ELECTION_SQL = f"""
WITH first_voters AS (
  SELECT DISTINCT voter_id FROM ({DECODED_VOTERS}) AS d WHERE voter_id IS NOT NULL
  UNION
  SELECT voter_id FROM ({REGISTER_VOTERS_SQL}) AS r
),
accepted AS (
  SELECT voter_id, {SLOT_SQL} AS slot FROM first_voters
  WHERE voter_id NOT IN (SELECT voter_id FROM ledger_votes WHERE voter_id IS NOT NULL)
)
SELECT c.candidate_id, c.candidate_name, c.party, COUNT(*) AS votes
FROM accepted AS a JOIN ({NUMBERED_CANDIDATES_SQL}) AS c ON c.slot = a.slot
GROUP BY c.candidate_id, c.candidate_name, c.party
"""
