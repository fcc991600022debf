"""Each batch job against the SQL that states its result, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ballotline.plans import assignment, profiles, votes
from tests.compare import assert_same

# (module, job name, JSON columns compared as parsed values)
JOBS = [
    (votes, "decode_votes", ()),
    (votes, "malformed_votes", ()),
    (votes, "late_votes", ()),
    (votes, "duplicate_deliveries", ()),
    (votes, "votes_per_candidate", ()),
    (votes, "votes_by_gender", ()),
    (votes, "tally_first_vote", ()),
    (votes, "gender_tally_first_vote", ()),
    (votes, "first_vote_wins", ()),
    (votes, "rejected_votes", ()),
    (votes, "ledger_projection", ()),
    (votes, "default_vote_weight", ()),
    (votes, "repeat_voter_report", ()),
    (votes, "candidate_name_variants", ()),
    (votes, "unknown_candidate_votes", ()),
    (votes, "ledger_tally_reconciliation", ()),
    (profiles, "successful_responses", ()),
    (profiles, "failed_responses", ()),
    (profiles, "first_profile_result", ()),
    (profiles, "full_names", ()),
    (profiles, "compose_addresses", ()),
    (profiles, "flatten_voters", ()),
    (profiles, "flatten_candidates", ()),
    (profiles, "voter_key_check", ()),
    (profiles, "voter_length_check", ()),
    (assignment, "assign_candidates", ()),
    (assignment, "voters_per_slot", ()),
    (assignment, "enrich_votes", ()),
    (assignment, "stamp_votes", ()),
    (assignment, "candidates_as_json", ("doc",)),
]


@pytest.mark.parametrize("module,name,json_cols", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql_sf001(spark, sf01, module, name, json_cols):
    df = getattr(module, name)(spark, sf01)
    assert_same(df, sf01, getattr(module, name.upper() + "_SQL"), json_cols)


@pytest.mark.parametrize("module,name,json_cols", JOBS, ids=[j[1] for j in JOBS])
def test_job_matches_sql_odd(spark, odd_dir, module, name, json_cols):
    # The SQL must not depend on DuckDB's session zone either.
    df = getattr(module, name)(spark, odd_dir)
    assert_same(df, odd_dir, getattr(module, name.upper() + "_SQL"), json_cols, time_zone="America/New_York")
