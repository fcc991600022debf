"""The election's result, repair and live timeline on small elections made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.operators.components import components
from ballotline.operators.decode import decode_voters, decode_votes
from ballotline.operators.enrich import CandidateSnapshot
from ballotline.plans import ledger, live, results
from ballotline.sinks.topics import TopicSink
from ballotline.sources.topics import TopicSource
from ballotline.streaming import archive, first_vote, record as voting, repair, timeline
from ballotline.streaming.runner import await_all
from tests.builders import BASE, candidates_df, record, records_df, vote_value


def _vote(voter: str | None, candidate: str | None, offset: int, minutes: float = 0, vote: int | None = 1) -> tuple:
    time = (BASE + dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S")
    return record(vote_value(voter, "female", candidate, time, vote), offset, offset, key=voter)


@pytest.fixture()
def election(spark, tmp_path):
    """Two candidates tie at 2, one has none; ids repeat and are NULL in the ledger; messages repeat."""
    stored = [("C0", "V1", BASE, 1), ("C1", "V1", BASE + dt.timedelta(hours=1), 1), ("C1", "V2", None, None),
              ("C1", None, BASE, 1), ("C9", "V8", BASE, 5)]
    messages = [_vote("V1", "C1", 0), _vote("V3", "C0", 1), _vote("V3", "C1", 2), _vote("V4", "C1", 3), _vote("V4", "C1", 3),
                _vote(None, "C2", 4), _vote("V5", "C2", 5, vote=0), _vote("V6", None, 6)]
    address = "1 Elm St, Apt 2, Avon, North, Utopia"
    people = [(f"V{i}", f"Voter {i}", 30, "female", None, None, address if i < 5 else None) for i in range(1, 8)]
    spark.createDataFrame(stored, schemas.LEDGER_SCHEMA).write.parquet(f"{tmp_path}/ledger_votes")
    records_df(spark, messages).write.parquet(f"{tmp_path}/vote_messages")
    spark.createDataFrame(people, schemas.VOTER_SCHEMA).write.parquet(f"{tmp_path}/registered_voters")
    candidates_df(spark).write.parquet(f"{tmp_path}/candidates")
    return str(tmp_path)


def test_ties_share_a_place_and_every_voter_counts_once(spark, election):
    found = {row.candidate_id: (row.votes, row.share, row.place) for row in results.election_result(spark, election).collect()}
    assert found == {"C0": (2, 0.5, 1), "C1": (2, 0.5, 1), "C2": (0, 0.0, 3)}


def test_states_list_all_leaders_of_a_tie(spark, election):
    north, unknown = results.results_by_state(spark, election).orderBy(F.desc("state")).collect()
    assert tuple(north) == ("Utopia", "North", 4, 4, 1.0, ["C0"], 2)
    assert tuple(unknown) == (None, None, 3, 2, 2 / 3, [], 0)


def test_a_second_repair_publishes_nothing(spark, election, tmp_path):
    topic = TopicSink("voting_topic", folder=f"{tmp_path}/published")
    tables = [spark.read.parquet(f"{election}/{name}") for name in ("ledger_votes", "registered_voters", "candidates")]
    published = decode_votes(spark.read.parquet(f"{election}/vote_messages"), ["voter_id"], keep=[])
    assert repair.republish_missing(repair.missing_votes(tables[0], published, *tables[1:]), topic) == 0
    sent = decode_votes(spark.read.parquet(topic.folder))
    assert {(row.voter_id, row.candidate_id, row.voter_name, row.party, row.vote) for row in sent.collect()} == {
        ("V2", "C1", "Voter 2", "Democrat", None), ("V8", "C9", None, None, 5)}
    everything = published.select("voter_id").unionByName(sent.select("voter_id"))
    assert repair.missing_votes(tables[0], everything, *tables[1:]).count() == 0
    assert {row.voter_id for row in ledger.switched_votes(spark, election).collect()} == {"V1"}


def test_the_timeline_is_the_same_for_any_split_and_after_a_restart(spark, sf001, tmp_path):
    wanted = {tuple(row) for row in live.stream_votes_over_time(spark, sf001).collect()}
    records = spark.read.schema(schemas.RECORD_SCHEMA).parquet(f"{sf001}/vote_messages.parquet")
    sink, source = TopicSink("votes_over_time", folder=f"{tmp_path}/topic"), TopicSource(
        path=f"{tmp_path}/landed", max_files_per_trigger=1)
    for portion in range(2):  # each portion lands after a stop; random files within it are micro-batches of their own
        part = records.where(F.pmod(F.xxhash64("offset", "partition"), F.lit(2)) == portion)
        part.repartition(2 + portion).write.parquet(f"{tmp_path}/landed/portion={portion}")
        await_all([timeline.start_timeline(spark, source, sink, f"{tmp_path}/checkpoint")])
    assert {tuple(row) for row in timeline.timeline(spark, sink).collect()} == wanted
    assert spark.read.parquet(sink.folder).select("batch_id").distinct().count() == 5


def test_the_archive_keeps_copies_once_across_batches_and_restarts(spark, tmp_path):
    rows = [record("a", 1, 0), record("a", 1, 0), record(None, 2, 90_000), record("a", 3, 5, topic="voters_topic")]
    kept = archive.archive_table(f"{tmp_path}/archive")
    for portion, landed in enumerate((rows, rows[:1] + [record(b"\xff", 4, 6)])):
        records_df(spark, landed).write.parquet(f"{tmp_path}/landed/portion={portion}")
        await_all([archive.start_archive(spark, [TopicSource(path=f"{tmp_path}/landed")], kept, f"{tmp_path}/checkpoint")])
    archive.archive_batch(records_df(spark, rows), 1, kept)  # a batch delivered again
    found = sorted((row.topic, row.offset, row.value, row.day.day) for row in kept.read(spark).collect())
    assert found == [("voters_topic", 3, b"a", 1), ("voting_topic", 1, b"a", 1), ("voting_topic", 2, None, 2),
                     ("voting_topic", 4, b"\xff", 1)]


def test_components_follow_chains_and_hubs(spark):
    chain, hub = [(i + 1, i) for i in range(40)], [(500, i) for i in range(501, 560)]
    links = spark.createDataFrame(chain + hub + [(7, 7), (900, 900), (None, 3)], "a long, b long")
    found = {row.id: row.component for row in components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys(range(500, 560), 500) | {900: 900}


def test_a_batch_reads_the_ledger_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    stored = spark.range(50).selectExpr("CAST(id AS STRING) AS voter_id").mapInArrow(counted, "voter_id string")
    votes = records_df(spark, [_vote(voter, "C0", offset) for offset, voter in enumerate(["7", "7", "70", "71", "71", None])])
    out = first_vote.FirstVoteOutputs.under(str(tmp_path), stored)
    first_vote.first_vote_batch(decode_votes(votes, keep=["partition", "offset", "timestamp"]), 0, out)
    assert read.value == 50
    assert {row.voter_id for row in out.accepted.read(spark).collect()} == {"70", "71"}
    assert sorted(row.reason for row in out.rejects.read(spark).collect()) == ["already_stored"] * 2 + ["no_voter", "repeat"]


def test_a_record_that_lands_again_later_is_not_rejected(spark, tmp_path):
    def landed(*offsets):
        voters = {0: "V1", 1: "V1", 2: "V2", 3: None}
        rows = [record(vote_value(voters[offset], "female", None, None), offset, offset) for offset in offsets]
        return decode_voters(records_df(spark, rows), keep=["partition", "offset", "timestamp"])

    out, ballot = voting.outputs_under(str(tmp_path), None), CandidateSnapshot.take(candidates_df(spark))
    for batch_id, offsets in enumerate([(0, 1, 3), (0, 0, 1, 2, 3)]):
        voting.record_batch(landed(*offsets), batch_id, ballot, out)
    assert sorted(row.voter_id for row in out.ledger.added_rows(spark).collect()) == ["V1", "V2"]
    assert sorted((row.offset, row.reason) for row in out.rejects.read(spark).collect()) == [(1, "repeat"), (3, "no_voter")]
