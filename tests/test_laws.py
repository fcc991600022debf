"""What jobs without a single right output must keep: brute force, round trips, counts that add up."""

from __future__ import annotations

import hashlib
import json
import os

import pyarrow.parquet as pq
import pytest

from ballotline.plans import indexing, live, recording, recovery, votes
from tests.compare import duck


@pytest.fixture(scope="module")
def tables(sf01):
    return sf01


def test_record_votes_laws(spark, tables):
    rows = recording.record_votes(spark, tables).collect()
    ids = [r.voter_id for r in rows]
    assert len(ids) == len(set(ids)) and all(r.vote == 1 for r in rows)
    con = duck(tables)
    stored = {r[0] for r in con.execute("SELECT voter_id FROM ledger_votes WHERE voter_id IS NOT NULL").fetchall()}
    assert not stored & set(ids)
    again = recovery.restart_record_votes(spark, tables).collect()
    assert {(r.voter_id, r.candidate_id, r.vote) for r in again} == {(r.voter_id, r.candidate_id, r.vote) for r in rows}
    replay = recovery.replay_ledger_batch(spark, tables).collect()
    assert {(r.voter_id, r.candidate_id) for r in replay} == {(r.voter_id, r.candidate_id) for r in rows}


def test_ledger_after_run_keeps_stored_rows(spark, tables):
    rows = recording.ledger_after_run(spark, tables).collect()
    con = duck(tables)
    stored = con.execute("SELECT COUNT(*) FROM ledger_votes").fetchone()[0]
    added = recording.record_votes(spark, tables).count()
    assert len(rows) == stored + added
    ids = [r.voter_id for r in rows if r.voter_id is not None]
    assert len(ids) == len(set(ids))


def test_store_then_publish_matches_ledger(spark, tables):
    msgs = recording.store_then_publish(spark, tables).collect()
    assert all(m.key == m.voter_id for m in msgs)
    docs = [json.loads(m.value) for m in msgs]
    assert all(len(d) == 15 and d["vote"] == 1 for d in docs)
    assert len({d["voter_id"] for d in docs}) == len(docs)


def test_schemaless_keeps_every_member(spark, tables):
    rows = votes.schemaless_votes(spark, tables).selectExpr("to_json(doc) AS doc").collect()
    con = duck(tables)
    total = con.execute("SELECT COUNT(*) FROM vote_messages").fetchone()[0]
    assert len(rows) == total
    with_client = [r for r in rows if r.doc and '"client"' in r.doc]
    assert with_client


def test_approx_distinct_within_bound(spark, tables):
    exact = dict(duck(tables).execute(
        f"SELECT candidate_id, COUNT(DISTINCT voter_id) FROM ({votes.DECODE_VOTES_SQL}) AS d "
        "WHERE voter_id IS NOT NULL GROUP BY candidate_id").fetchall())
    for job in (votes.approx_distinct_voters, live.stream_approx_distinct_voters):
        est = {r.candidate_id: r.voters_estimate for r in job(spark, tables).collect()}
        assert set(est) == set(exact)
        for k, n in exact.items():
            assert abs(est[k] - n) <= 0.05 * n, (job.__name__, k, est[k], n)


def test_tally_messages_leave_nulls_out(spark, tables):
    for job in (votes.tally_messages, votes.gender_tally_messages):
        for r in job(spark, tables).collect():
            assert "null" not in json.dumps(json.loads(r.value))


def test_changelog_and_bulk_bodies(spark, tables):
    updates = live.tally_changelog(spark, tables).collect()
    assert {u.topic for u in updates} == {"votes_per_candidate", "votes_by_gender"}
    bodies = indexing.index_bulk_requests(spark, tables).collect()
    for b in bodies:
        lines = b.body.rstrip("\n").split("\n")
        assert len(lines) == 2 * b.documents
        assert all("_id" in json.loads(line)["index"] for line in lines[0::2])


def _python_voter_id(raw):
    if raw is None:
        return None
    try:
        doc = json.loads(raw.decode("utf-8", "replace"))
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    vid = doc.get("voter_id")
    return vid if isinstance(vid, str) else None


def test_record_votes_brute_force(spark, tables):
    msgs = pq.read_table(os.path.join(tables, "voter_messages.parquet")).to_pylist()
    msgs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    ledger = {r["voter_id"] for r in pq.read_table(os.path.join(tables, "ledger_votes.parquet")).to_pylist()
              if r["voter_id"] is not None}
    cands = sorted(r["candidate_id"] for r in pq.read_table(os.path.join(tables, "candidates.parquet")).to_pylist())
    seen, want = set(), set()
    for r in msgs:
        vid = _python_voter_id(r["value"])
        if vid is None or vid in seen:
            continue
        seen.add(vid)
        if vid in ledger:
            continue
        slot = int(hashlib.md5(f"42:{vid}".encode("utf-8")).hexdigest()[:8], 16) % len(cands)
        want.add((vid, cands[slot]))
    got = {(r.voter_id, r.candidate_id) for r in recording.record_votes(spark, tables).collect()}
    assert got == want


def test_schemaless_round_trip(spark, tables):
    rows = pq.read_table(os.path.join(tables, "vote_messages.parquet")).to_pylist()
    want = {}
    for r in rows:
        raw = r["value"]
        try:
            doc = json.loads(raw.decode("utf-8", "replace")) if raw else None
        except ValueError:
            doc = None
        want.setdefault((r["partition"], r["offset"]), doc)
    got = votes.schemaless_votes(spark, tables).selectExpr("partition", "offset", "to_json(doc) AS doc").collect()
    assert len(got) == len(rows)
    for g in got:
        parsed = json.loads(g.doc) if g.doc is not None else None
        assert parsed == want[(g.partition, g.offset)], (g.partition, g.offset)


def _norm_row(values):
    return tuple((v is None, str(v)) for v in values)


def test_tally_messages_round_trip(spark, tables):
    con = duck(tables)
    for job, sql, keys in ((votes.tally_messages, votes.VOTES_PER_CANDIDATE_SQL,
                             ["candidate_id", "candidate_name", "party", "votes"]),
                            (votes.gender_tally_messages, votes.VOTES_BY_GENDER_SQL,
                             ["candidate_id", "candidate_name", "party", "voter_gender", "votes"])):
        got = sorted(_norm_row([json.loads(r.value).get(k) for k in keys])
                     for r in job(spark, tables).collect())
        want = sorted(_norm_row(r) for r in con.execute(sql).fetchall())
        assert got == want, job.__name__


def test_published_votes_carry_voter_and_candidate(spark, tables):
    cands = {r["candidate_id"]: r for r in pq.read_table(os.path.join(tables, "candidates.parquet")).to_pylist()}
    voters = {}
    msgs = pq.read_table(os.path.join(tables, "voter_messages.parquet")).to_pylist()
    msgs.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    for r in msgs:
        vid = _python_voter_id(r["value"])
        if vid is not None and vid not in voters:
            voters[vid] = json.loads(r["value"].decode("utf-8", "replace"))
    for m in recording.store_then_publish(spark, tables).collect():
        doc = json.loads(m.value)
        voter = voters[doc["voter_id"]]
        for f in ("voter_name", "voter_gender", "email", "phone", "address"):
            assert doc[f] == (voter.get(f) if isinstance(voter.get(f), str) else None)
        cand = cands[doc["candidate_id"]]
        for f in ("candidate_name", "candidate_age", "candidate_gender", "party", "image_url"):
            assert doc[f] == cand[f]


def test_recorder_rejects_account_for_every_record(spark, tables):
    rows = pq.read_table(os.path.join(tables, "voter_messages.parquet")).to_pylist()
    records = len({(row["partition"], row["offset"]) for row in rows})  # a record landed twice is one record
    rejected = recording.rejected_voter_records(spark, tables).collect()
    accepted = recording.record_votes(spark, tables).count()
    assert accepted + len(rejected) == records
    assert {r.reason for r in rejected} <= {"no_voter", "already_stored", "repeat"}


def test_index_history_keeps_every_update(spark, tables):
    history = indexing.index_history(spark, tables).collect()
    latest = {(r.candidate_id, r.candidate_name, r.party): r.votes
              for r in indexing.index_tally_updates(spark, tables).collect()}
    assert len(history) >= len(latest)
    assert {(r.candidate_id, r.candidate_name, r.party) for r in history} == set(latest)
