"""Flattening, key and length checks, seeding and assignment on made-up fetches."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import settings, strategies as st
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.operators import profiles
from ballotline.operators.enrich import CandidateSnapshot, NoCandidatesError
from tests.builders import candidates_df, person, profile, profiles_df


def test_full_name_and_address_rules(spark):
    decomposed = unicodedata.normalize("NFD", "Zoë")
    rows = [
        profile(1, 1, "voter", 200, person("u1", first="Zoë", last="Ng")),
        profile(2, 2, "voter", 200, person("u2", first=" Ann ", last=None)),
        profile(3, 3, "voter", 200, person("u3", first=decomposed, last="Ng", number=None)),
        profile(4, 4, "voter", 200, person("u4", number=12, street="Elm St", city="Avon", state="North", country="Utopia")),
    ]
    out = {r.fetch_id: r for r in profiles.flatten_voters(profiles_df(spark, rows)).collect()}
    assert out[1].voter_name == "Zoë Ng"
    assert out[2].voter_name is None                       # never the text 'None'
    assert out[3].voter_name == decomposed + " Ng"          # kept decomposed
    assert out[3].address is None
    assert out[4].address == "12 Elm St, Avon, North, Utopia"


def test_status_and_empty_results(spark):
    rows = [
        profile(1, 1, "voter", 503, None),
        profile(2, 2, "voter", 200, None),                  # success with an empty array
        profile(3, 3, "voter", 200, person("u3"), extra_results=1),
    ]
    df = profiles_df(spark, rows)
    assert [r.fetch_id for r in profiles.flatten_voters(df).collect()] == [3]
    lifted = {r.fetch_id: r for r in profiles.lift_first_result(df).collect()}
    assert lifted[2].uuid is None and lifted[3].uuid == "u3"


def test_assignment_needs_candidates(spark):
    with pytest.raises(NoCandidatesError):
        CandidateSnapshot.take(spark.createDataFrame([], schemas.CANDIDATE_SCHEMA))


def test_assignment_is_stable_across_partitionings(spark):
    voters = spark.range(0, 500).select(F.concat(F.lit("voter-"), F.col("id").cast("string")).alias("voter_id"))
    snap = CandidateSnapshot.take(candidates_df(spark))
    a = {r.voter_id: r.candidate_id for r in snap.assign(voters.repartition(1)).collect()}
    b = {r.voter_id: r.candidate_id for r in snap.assign(voters.repartition(7)).collect()}
    assert a == b and set(a.values()) == {"C0", "C1", "C2"}


def test_large_ballot_falls_back_to_a_join(spark):
    rows = [(f"C{i:03d}", f"Name {i}", 40, "f", "P", "u") for i in range(12)]
    cands = spark.createDataFrame(rows, schemas.CANDIDATE_SCHEMA)
    voters = spark.range(0, 200).select(F.concat(F.lit("v"), F.col("id").cast("string")).alias("voter_id"))
    small = CandidateSnapshot.take(cands)
    big = CandidateSnapshot.take(cands, max_literal=5)
    assert big.rows is None
    a = {r.voter_id: r.candidate_id for r in small.assign(voters).collect()}
    b = {r.voter_id: r.candidate_id for r in big.assign(voters).collect()}
    assert a == b
    enriched = {r.voter_id: r.candidate_name for r in big.enrich(voters).collect()}
    assert all(enriched[v] == f"Name {int(a[v][1:])}" for v in a)


def test_snapshot_survives_restart(spark, tmp_path):
    folder = str(tmp_path / "snap")
    first = CandidateSnapshot.take_once(candidates_df(spark), folder)
    changed = candidates_df(spark, [("A0", "New", 1, "x", "P", "u")])
    again = CandidateSnapshot.take_once(changed, folder)
    assert first.rows == again.rows and again.count == 3


fetch_strategy = st.lists(st.tuples(st.sampled_from(["p", "q", "r", None]), st.integers(0, 5)),
                          min_size=1, max_size=12)
