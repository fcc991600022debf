"""Arrival-order operators against brute-force Python on made-up records."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from ballotline.operators import arrival, first_vote
from ballotline.operators.decode import decode_votes
from ballotline.operators.numbering import global_row_number
from tests.builders import BASE, record, records_df, vote_value


def _late_brute(rows, delay=60):
    """rows: (ts, partition, offset, voting_time) -> {(partition, offset): lag}."""
    order = sorted(set(rows), key=lambda r: (r[0], r[1], r[2]))
    best = None
    late = {}
    for ts, p, o, vt in order:
        if vt is not None and best is not None and (best - vt).total_seconds() > delay:
            late[(p, o)] = int((best - vt).total_seconds() // 1)
        if vt is not None:
            best = vt if best is None else max(best, vt)
    return late


def test_late_votes_match_brute_force(spark):
    rnd = random.Random(7)
    rows, values = [], []
    for i in range(300):
        ts = rnd.uniform(0, 3600)
        vt = BASE + dt.timedelta(seconds=ts - rnd.choice([0, 0, 0, 5, 200, 4000]))
        vt = vt.replace(microsecond=0)
        text = vt.strftime("%Y-%m-%d %H:%M:%S") if rnd.random() > 0.05 else None
        rows.append(record(vote_value(f"V{i % 50}", "male", "C0", text), i, ts, partition=i % 3))
        values.append((BASE + dt.timedelta(seconds=ts), i % 3, i, vt.replace(tzinfo=None) if text else None))
    rows.append(rows[10])                                   # a record landed twice
    values.append(values[10])
    decoded = decode_votes(records_df(spark, rows), ["voter_id", "candidate_id", "voting_time"])
    got = arrival.late_rows(decoded, ["voter_id", "candidate_id"], buckets=5).collect()
    want = _late_brute([(ts.replace(tzinfo=None), p, o, vt) for ts, p, o, vt in values])
    counts = {}
    for r in got:
        counts[(r.partition, r.offset)] = counts.get((r.partition, r.offset), 0) + 1
        assert want[(r.partition, r.offset)] == r.lag_seconds
    assert set(counts) == set(want)
    assert counts.get((1, 10), 0) in (0, 2)                  # copies listed together or not at all


def test_global_row_number(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    numbered = global_row_number(df.repartition(5), ["k"]).collect()
    assert sorted((r.k, r.row_number) for r in numbered) == [(k, k + 1) for k in range(1000)]


def test_duplicate_deliveries(spark):
    v = vote_value("V1", "male", "C0", "2024-01-01 10:00:00")
    rows = [record(v, 0, 0, key="V1"), record(v, 0, 0, key="V1"),          # landed twice
            record(v, 5, 3, key="V1"),                                     # producer retry
            record(None, 6, 4), record(None, 7, 5),                        # NULL values group together
            record("x", 8, 6, key="V2")]
    out = {(r.key, r.value): (r.copies, r.records) for r in
           arrival.duplicate_deliveries(records_df(spark, rows)).collect()}
    assert out == {(b"V1", v.encode()): (3, 2), (None, None): (2, 2)}


votes_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["C0", "C1"]),
              st.integers(0, 20), st.booleans()),
    min_size=1, max_size=25)


@settings(max_examples=8, deadline=None)
@given(votes_strategy)
def test_first_vote_wins_properties(spark, rows):
    recs = []
    for i, (voter, cand, t, twice) in enumerate(rows):
        value = vote_value(voter, "female", cand, "2024-01-01 10:00:00") if voter else "not json"
        r = record(value, i, t, partition=i % 2, key=voter)
        recs.append(r)
        if twice:
            recs.append(r)
    decoded = decode_votes(records_df(spark, recs), ["voter_id", "candidate_id"])
    stored = decoded.sparkSession.createDataFrame([("c",)], "voter_id string")
    cols = ["partition", "offset", "voter_id", "candidate_id"]
    for parts in (1, 3):
        d = decoded.repartition(parts)
        acc = first_vote.accepted_votes(d, stored, cols).collect()
        rej = first_vote.rejected_votes(d, stored, cols).collect()
        assert len(acc) + len(rej) == len(recs)
        ids = [r.voter_id for r in acc]
        assert len(ids) == len(set(ids)) and "c" not in ids and None not in ids
        firsts = {}
        for (k, v, _, p, o, ts, _) in recs:
            voter = next((x[0] for x in rows if x[0] and k is not None and x[0] == k.decode()), None)
            if voter and voter != "c":
                firsts[voter] = min(firsts.get(voter, (ts, p, o)), (ts, p, o))
        assert {r.voter_id: (r.partition, r.offset) for r in acc} == {v: (p, o) for v, (ts, p, o) in firsts.items()}


late_strategy = st.lists(
    st.tuples(st.integers(0, 30), st.integers(0, 2), st.one_of(st.none(), st.integers(-300, 300)), st.booleans()),
    min_size=1, max_size=30)


@settings(max_examples=8, deadline=None)
@given(late_strategy, st.integers(1, 6))
def test_late_votes_property(spark, rows, buckets):
    recs, values = [], []
    for i, (t, part, shift, twice) in enumerate(rows):
        ts = BASE + dt.timedelta(seconds=t)
        vt = None if shift is None else (ts + dt.timedelta(seconds=shift)).replace(microsecond=0)
        text = vt.strftime("%Y-%m-%d %H:%M:%S") if vt else None
        r = record(vote_value(f"V{i}", "male", "C0", text), i, t, partition=part)
        recs.append(r)
        values.append((ts.replace(tzinfo=None), part, i, vt.replace(tzinfo=None) if vt else None))
        if twice:
            recs.append(r)
    decoded = decode_votes(records_df(spark, recs), ["voter_id", "candidate_id", "voting_time"])
    got = {}
    for r in arrival.late_rows(decoded, ["voter_id", "candidate_id"], buckets=buckets).collect():
        got[(r.partition, r.offset)] = r.lag_seconds
    assert got == _late_brute(values)
