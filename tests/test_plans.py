"""Physical plan guards: no cross joins, pruned scans, partial aggregation."""

from __future__ import annotations

import inspect

import pytest

from ballotline.plans import assignment, ledger, profiles, votes, voter_topic

# Batch jobs whose plans are built without running a stream or writing a table.
PLANNED = [
    (votes, "decode_votes"), (votes, "votes_per_candidate"), (votes, "votes_by_gender"),
    (votes, "tally_first_vote"), (votes, "gender_tally_first_vote"), (votes, "first_vote_wins"),
    (votes, "ledger_projection"), (votes, "late_votes"), (votes, "duplicate_deliveries"),
    (votes, "default_vote_weight"), (votes, "repeat_voter_report"), (votes, "candidate_name_variants"),
    (votes, "unknown_candidate_votes"), (votes, "approx_distinct_voters"), (votes, "ledger_tally_reconciliation"),
    (voter_topic, "decode_voters"), (profiles, "flatten_voters"), (profiles, "voter_key_check"),
    (profiles, "voter_length_check"), (assignment, "assign_candidates"), (assignment, "voters_per_slot"),
    (assignment, "enrich_votes"), (ledger, "ledger_orphans"), (ledger, "ledger_votes_per_candidate"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PLANNED, ids=[n for _, n in PLANNED])
def test_no_cross_joins_and_no_python_rows(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    # Everything runs in the JVM: no Python UDF operators in batch plans.
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tally_reads_only_the_value_column_and_aggregates_partially(spark, sf001):
    df = votes.votes_per_candidate(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in plan
    assert "partial_sum" in plan


def test_enrichment_needs_no_keyed_exchange(spark, sf001):
    # The ballot is inlined, so no shuffle on a key; spreading the input before parsing is allowed.
    plan = _plan(assignment.enrich_votes(spark, sf001))
    assert "hashpartitioning" not in plan


def test_every_planned_job_takes_spark_and_a_folder():
    for module, name in PLANNED:
        assert list(inspect.signature(getattr(module, name)).parameters)[:2] == ["spark", "tables_dir"]
