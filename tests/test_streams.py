"""Streaming jobs on made-up topics landed one file per micro-batch."""

from __future__ import annotations

import datetime as dt

import pytest

from ballotline import schemas
from ballotline.operators.decode import decode_voters
from ballotline.operators.enrich import CandidateSnapshot, NoCandidatesError
from ballotline.sinks.index import IndexSettings
from ballotline.sinks.tables import commit_batch, read_committed
from ballotline.sources.topics import TopicSource
from ballotline.streaming import first_vote, index, record, tally as live
from ballotline.streaming.runner import await_all
from tests.builders import BASE as BASE_TIME, candidates_df, record as rec, records_df, vote_value

# The golden changelog: (batch input, per-candidate updates, per-gender updates).
# Times are on 2024-01-01 UTC.  Every voter here is made up.
GOLDEN = [
    ([("V1", "female", "C0", "10:00:00", 1), ("V2", "male", "C1", "10:00:05", 1), ("V3", "male", "C0", "10:00:10", 1)],
     {("C0", 2), ("C1", 1)}, {("C0", "female", 1), ("C0", "male", 1), ("C1", "male", 1)}),
    ([("V4", "female", "C0", "10:10:00", 1)], {("C0", 3)}, {("C0", "female", 2)}),
    ([("V1", "female", "C1", "10:20:00", 1)], {("C1", 2)}, {("C1", "female", 1)}),          # repeat voter
    ([("V5", "male", "C2", "09:00:00", 1)], {("C2", 1)}, {("C2", "male", 1)}),              # late
    ([("V6", "female", "C1", "10:21:00", 0), ("V2", "male", "C0", "10:22:00", 1)],          # zero weight
     {("C0", 4), ("C1", 2)}, {("C0", "male", 2), ("C1", "female", 2)}),
    (["not json"], {(None, None)}, {(None, None, 0)}),                                        # malformed
]


def _land_golden(spark, folder, upto=len(GOLDEN)):
    offset = 0
    for i, (inputs, _, _) in enumerate(GOLDEN[:upto]):
        rows = []
        for item in inputs:
            if isinstance(item, str):
                rows.append(rec(item, offset, offset, key=None))
            else:
                voter, gender, cand, t, vote = item
                rows.append(rec(vote_value(voter, gender, cand, f"2024-01-01 {t}", vote), offset, offset, key=voter))
            offset += 1
        records_df(spark, rows).coalesce(1).write.parquet(f"{folder}/portion={i}")


def test_golden_changelog(spark, tmp_path):
    topic = str(tmp_path / "topic")
    _land_golden(spark, topic)
    out = live.TallyOutputs.under(str(tmp_path / "out"))
    live.run_tally(spark, TopicSource(path=topic, max_files_per_trigger=1), out)

    import json
    per_cand = {}
    for r in live.changelog(spark, out.per_candidate).collect():
        d = json.loads(r.value)
        per_cand.setdefault(r.batch_id, set()).add((d.get("candidate_id"), d.get("votes")))
    by_gender = {}
    for r in live.changelog(spark, out.by_gender).collect():
        d = json.loads(r.value)
        by_gender.setdefault(r.batch_id, set()).add((d.get("candidate_id"), d.get("voter_gender"), d.get("votes")))
    for i, (_, want_a1, want_a2) in enumerate(GOLDEN):
        assert per_cand[i] == want_a1, f"batch {i}"
        assert by_gender[i] == want_a2, f"batch {i}"
    # The malformed message publishes {} and {"votes":0}: NULL members left out.
    last = {r.value for r in live.changelog(spark, out.per_candidate).where("batch_id = 5").collect()}
    assert last == {"{}"}
    # Final state equals the batch tally; updates are totals, never summed.
    final = {(r.candidate_id, r.votes) for r in live.final_candidate_totals(spark, out).collect()}
    assert final == {("C0", 4), ("C1", 2), ("C2", 1), (None, None)}


def test_restart_resumes_from_checkpoint(spark, tmp_path):
    topic = str(tmp_path / "topic")
    _land_golden(spark, topic, upto=3)
    out = live.TallyOutputs.under(str(tmp_path / "out"))
    source = TopicSource(path=topic, max_files_per_trigger=1)
    live.run_tally(spark, source, out)
    # Land the rest only after the first run stopped.
    offset = 100
    for i, (inputs, _, _) in enumerate(GOLDEN[3:], start=3):
        rows = []
        for item in inputs:
            if isinstance(item, str):
                rows.append(rec(item, offset, offset))
            else:
                voter, gender, cand, t, vote = item
                rows.append(rec(vote_value(voter, gender, cand, f"2024-01-01 {t}", vote), offset, offset, key=voter))
            offset += 1
        records_df(spark, rows).coalesce(1).write.parquet(f"{topic}/portion={i}")
    live.run_tally(spark, source, out)
    final = {(r.candidate_id, r.votes) for r in live.final_candidate_totals(spark, out).collect()}
    assert final == {("C0", 4), ("C1", 2), ("C2", 1), (None, None)}
    genders = {(r.candidate_id, r.voter_gender, r.votes) for r in live.final_gender_counts(spark, out).collect()}
    assert ("C0", "male", 2) in genders and (None, None, 0) in genders


def test_commit_batch_is_replay_safe(spark, tmp_path):
    table = str(tmp_path / "t")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert commit_batch(df, table, 7)
    assert not commit_batch(df, table, 7)
    got = read_committed(spark, table, df.schema)
    assert sorted(r.x for r in got.collect()) == [1, 2]


def _voter_records(spark, voters):
    import json
    rows = []
    for i, v in enumerate(voters):
        value = "not json" if v is None else json.dumps({"voter_id": v, "voter_name": f"N {v}", "voter_age": 30,
                                                         "voter_gender": "female", "email": None,
                                                         "phone": None, "address": None})
        rows.append(rec(value, i, i, key=v, topic="voters_topic"))
    return records_df(spark, rows)


def test_record_votes_first_wins_and_replay(spark, tmp_path):
    topic = str(tmp_path / "voters")
    _voter_records(spark, ["a", "b", "a", None, "stored"]).coalesce(1).write.parquet(f"{topic}/portion=0")
    stored = spark.createDataFrame([("C0", "stored", dt.datetime(2024, 1, 1), 1)], schemas.LEDGER_SCHEMA)
    out = record.outputs_under(str(tmp_path / "out"), stored)
    fixed = dt.datetime(2026, 11, 3, 12, 0, 0, 750000, tzinfo=dt.timezone.utc)
    record.run_recording(spark, TopicSource(path=topic), candidates_df(spark), out, clock=lambda: fixed)
    added = {r.voter_id: r for r in out.ledger.added_rows(spark).collect()}
    assert set(added) == {"a", "b"}
    assert all(r.vote == 1 and r.voting_time == dt.datetime(2026, 11, 3, 12, 0, 0) for r in added.values())
    reasons = sorted((r.offset, r.reason) for r in out.rejects.read(spark).collect())
    assert reasons == [(2, "repeat"), (3, "no_voter"), (4, "already_stored")]
    # Publishing carries the stored time as text and the candidate's fields.
    import json
    msgs = [json.loads(r.value) for r in spark.read.parquet(out.votes.folder).selectExpr("CAST(value AS STRING) AS value").collect()]
    assert {m["voter_id"] for m in msgs} == {"a", "b"}
    assert all(m["voting_time"] == "2026-11-03 12:00:00" and m["vote"] == 1 and m["email"] is None for m in msgs)
    # The same batch delivered again changes nothing.
    batch = decode_voters(spark.read.parquet(f"{topic}/portion=0"), keep=record.RECORD_COORDINATES)
    record.record_batch(batch, 0, CandidateSnapshot.take(candidates_df(spark)), out)
    assert out.ledger.added_rows(spark).count() == 2
    assert spark.read.parquet(out.votes.folder).count() == 2


def test_record_votes_fails_without_candidates(spark, tmp_path):
    out = record.outputs_under(str(tmp_path / "out"), None)
    empty = spark.createDataFrame([], schemas.CANDIDATE_SCHEMA)
    with pytest.raises(NoCandidatesError):
        record.start_recording(spark, TopicSource(path=str(tmp_path / "none")), empty, out)


def test_index_ids_keep_latest_and_history_keeps_all(spark, tmp_path):
    topic = str(tmp_path / "topic")
    _land_golden(spark, topic)
    tallies = live.TallyOutputs.under(str(tmp_path / "out"))
    live.run_tally(spark, TopicSource(path=topic, max_files_per_trigger=1), tallies, ("per_candidate",))
    with_ids = index.IndexOutputs.under(str(tmp_path / "ids"))
    index.run_index(spark, tallies.per_candidate, with_ids)
    latest = {(r.candidate_id, r.votes) for r in index.read_index(spark, with_ids).collect()}
    assert latest == {("C0", 4), ("C1", 2), ("C2", 1), (None, None)}
    history = index.IndexOutputs.under(str(tmp_path / "hist"), IndexSettings(document_ids=False))
    index.run_index(spark, tallies.per_candidate, history)
    assert index.read_index(spark, history).count() == live.changelog(spark, tallies.per_candidate).count()
    bodies = history.bodies.read(spark).collect()
    assert sum(b.documents for b in bodies) == index.read_index(spark, history).count()
    assert all(b.body.endswith("\n") for b in bodies)


def test_strategies_agree_across_batches_and_restart(spark, tmp_path):
    import json
    voters = ["a", "b", "a", None, "stored", "c", "b", "d", "a", "e", "e", "c"]
    topic = str(tmp_path / "votes")
    # Three landings, the last one after a restart; one record landed twice.
    for part, idx in enumerate([range(0, 4), range(4, 8), range(8, 12)]):
        rows = []
        for i in idx:
            v = voters[i]
            value = vote_value(v, "female", "C1", "2024-01-01 10:00:00") if v else "not json"
            rows.append(rec(value, i, i, key=v))
            if i == 5:
                rows.append(rec(value, i, i, key=v))
        records_df(spark, rows).coalesce(1).write.parquet(f"{topic}/portion={part}")
        if part == 1:
            break
    stored = spark.createDataFrame([("C0", "stored", dt.datetime(2024, 1, 1), 1)], schemas.LEDGER_SCHEMA)
    outs = {s: first_vote.FirstVoteOutputs.under(str(tmp_path / s), stored) for s in first_vote.STRATEGIES}
    source = TopicSource(path=topic, max_files_per_trigger=1)
    for s, out in outs.items():
        await_all([first_vote.start_first_vote(spark, source, out, strategy=s)])
    rows = []
    for i in range(8, 12):
        v = voters[i]
        rows.append(rec(vote_value(v, "female", "C1", "2024-01-01 10:00:00"), i, i, key=v))
    records_df(spark, rows).coalesce(1).write.parquet(f"{topic}/portion=2")
    for s, out in outs.items():
        await_all([first_vote.start_first_vote(spark, source, out, strategy=s)])
    results = {}
    for s, out in outs.items():
        acc = sorted((r.voter_id, r.offset) for r in out.accepted.read(spark).collect())
        rej = sorted((r.offset, r.voter_id or "", r.reason) for r in out.rejects.read(spark).collect())
        results[s] = (acc, rej)
    assert results["keyed_state"] == results["ledger_join"], results
    acc, rej = results["keyed_state"]
    assert acc == [("a", 0), ("b", 1), ("c", 5), ("d", 7), ("e", 9)]
    assert len(acc) + len(rej) == len(voters) + 1
    assert (4, "stored", "already_stored") in rej and (5, "c", "repeat") in rej and (3, "", "no_voter") in rej


def test_record_votes_survives_a_crash_mid_batch(spark, tmp_path):
    topic = str(tmp_path / "voters")
    _voter_records(spark, ["a", "b", "a", "c"]).coalesce(1).write.parquet(f"{topic}/portion=0")
    out = record.outputs_under(str(tmp_path / "out"), None)
    calls = {"n": 0}

    def failing_clock():
        # Fails once, after the rejects are committed and before the ledger is.
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure for the test")
        return dt.datetime(2026, 11, 3, 12, 0, 0, tzinfo=dt.timezone.utc)

    with pytest.raises(Exception):
        record.run_recording(spark, TopicSource(path=topic), candidates_df(spark), out, clock=failing_clock)
    assert out.rejects.read(spark).count() == 1          # committed before the failure
    assert out.ledger.added_rows(spark).count() == 0
    record.run_recording(spark, TopicSource(path=topic), candidates_df(spark), out, clock=failing_clock)
    assert sorted(r.voter_id for r in out.ledger.added_rows(spark).collect()) == ["a", "b", "c"]
    assert out.rejects.read(spark).count() == 1
    assert spark.read.parquet(out.votes.folder).count() == 3


def test_late_votes_across_batches(spark, tmp_path):
    from ballotline.streaming import late

    topic = str(tmp_path / "topic")
    _land_golden(spark, topic)
    out = late.LateOutputs.under(str(tmp_path / "late"))
    await_all([late.start_late_votes(spark, TopicSource(path=topic, max_files_per_trigger=1), out)])
    rows = [(r.voter_id, r.lag_seconds, r.batch_id) for r in out.late.read(spark).collect()]
    # V5 votes at 09:00 after 10:20 was seen two batches earlier.
    assert rows == [("V5", 4800, 3)]


def test_committed_but_unpublished_batch_is_published_on_replay(spark, tmp_path):
    import shutil

    topic = str(tmp_path / "voters")
    _voter_records(spark, ["a", "b"]).coalesce(1).write.parquet(f"{topic}/portion=0")
    out = record.outputs_under(str(tmp_path / "out"), None)
    record.run_recording(spark, TopicSource(path=topic), candidates_df(spark), out)
    published = f"{out.votes.folder}/batch_id=0"
    stored = sorted((r.voter_id, r.voting_time) for r in out.ledger.added_rows(spark).collect())
    # As if the job stopped after committing the ledger batch and before publishing it.
    shutil.rmtree(published)
    batch = decode_voters(spark.read.parquet(f"{topic}/portion=0"), keep=record.RECORD_COORDINATES)
    record.record_batch(batch, 0, CandidateSnapshot.take(candidates_df(spark)), out)
    import json
    msgs = [json.loads(r.value) for r in
            spark.read.parquet(published).selectExpr("CAST(value AS STRING) AS value").collect()]
    assert sorted(m["voter_id"] for m in msgs) == ["a", "b"]
    assert sorted((r.voter_id, r.voting_time) for r in out.ledger.added_rows(spark).collect()) == stored


@pytest.mark.parametrize("seed,portions", [(1, 2), (2, 4), (3, 7)])
def test_stream_equals_batch_for_any_split(spark, tmp_path, seed, portions):
    """Random made-up vote topics, landed in time order as several files, one file per trigger."""
    import random

    from ballotline.operators import first_vote as first_vote_ops, tally as tally_ops
    from ballotline.operators.decode import decode_votes

    rnd = random.Random(seed)
    rows = []
    for i in range(120):
        voter = f"V{rnd.randint(0, 40)}"
        cand = rnd.choice(["C0", "C1", "C2", None])
        t = rnd.uniform(0, 1000)
        late = rnd.random() < 0.1
        when = (BASE_TIME + dt.timedelta(seconds=t - (3600 if late else 0))).strftime("%Y-%m-%d %H:%M:%S")
        value = "not json" if rnd.random() < 0.03 else vote_value(voter, rnd.choice(["female", "male"]), cand, when,
                                                                   rnd.choice([1, 1, 1, 0]))
        rows.append(rec(value, i, t, partition=i % 3, key=voter))
    rows.sort(key=lambda r: (r[5], r[3], r[4]))
    topic = str(tmp_path / "topic")
    cuts = sorted(rnd.sample(range(1, len(rows)), portions - 1))
    for n, (a, b) in enumerate(zip([0] + cuts, cuts + [len(rows)])):
        records_df(spark, rows[a:b]).coalesce(1).write.parquet(f"{topic}/portion={n:02d}")
    source = TopicSource(path=topic, max_files_per_trigger=1)

    out = live.TallyOutputs.under(str(tmp_path / "tally"))
    live.run_tally(spark, source, out)
    batch = decode_votes(records_df(spark, rows))

    def key(r):
        return tuple((v is None, v) for v in r)

    want = sorted((tuple(r) for r in tally_ops.votes_per_candidate(batch).collect()), key=key)
    got = sorted((tuple(r) for r in live.final_candidate_totals(spark, out).select(
        "candidate_id", "candidate_name", "party", "votes").collect()), key=key)
    assert got == want

    stored = spark.createDataFrame([("C0", "V0", dt.datetime(2024, 1, 1), 1)], schemas.LEDGER_SCHEMA)
    fv = first_vote.FirstVoteOutputs.under(str(tmp_path / "fv"), stored)
    await_all([first_vote.start_first_vote(spark, source, fv)])
    cols = ["voter_id", "partition", "offset"]
    want_fv = sorted(tuple(r) for r in first_vote_ops.accepted_votes(batch, stored.select("voter_id"), cols)
                     .select(*cols).collect())
    got_fv = sorted(tuple(r) for r in fv.accepted.read(spark).select(*cols).collect())
    assert got_fv == want_fv
