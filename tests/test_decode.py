"""Decoder edge cases on made-up messages.

All messages here, including the malformed and corrupted ones, are invented
for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from ballotline.operators.decode import decode_votes, quarantine
from ballotline.plans import live, voter_topic, votes
from ballotline.sources.topics import text_records
from tests.builders import record, records_df, vote_value


def _decode(spark, values):
    rows = [record(v, i, i) for i, v in enumerate(values)]
    out = decode_votes(records_df(spark, rows)).orderBy("offset").collect()
    return out


def test_typed_fields_and_flags(spark):
    good = vote_value("V1", "female", "C0", "2024-01-01 10:00:00")
    extra = vote_value("V2", "male", "C1", "2024-01-01 10:00:01", client={"kiosk": "K-1"})
    age_text = json.dumps({**json.loads(good), "voter_age": "61"})
    age_frac = json.dumps({**json.loads(good), "voter_age": 1.5})
    bad_time = vote_value("V3", "male", "C1", "bad")
    iso_time = vote_value("V4", "male", "C1", "2024-01-01T10:00:02Z")
    vote_text = vote_value("V5", "male", "C1", "2024-01-01 10:00:03", vote="1")
    name_number = json.dumps({**json.loads(good), "voter_name": 5})
    rows = _decode(spark, [good, extra, age_text, age_frac, bad_time, iso_time, vote_text, name_number,
                           None, "", "not json", good[:40], "[1, 2]"])
    r = {i: row for i, row in enumerate(rows)}
    assert r[0].voter_id == "V1" and r[0].vote == 1 and not r[0].corrupt
    assert r[0].voting_time == dt.datetime(2024, 1, 1, 10, 0, 0)
    assert not r[1].corrupt and r[1].voter_id == "V2"                      # unknown member ignored
    assert r[2].voter_age is None and r[2].voter_id == "V1" and r[2].corrupt  # "61" is not an integer
    assert r[3].voter_age is None and r[3].corrupt                           # 1.5 is not an integer
    assert r[4].voting_time is None and r[4].corrupt and r[4].voter_id == "V3"
    assert r[5].voting_time == dt.datetime(2024, 1, 1, 10, 0, 2) and not r[5].corrupt
    assert r[6].vote is None and r[6].corrupt
    assert r[7].voter_name is None and r[7].corrupt                          # a number is not text
    assert r[8].voter_id is None and not r[8].corrupt                        # NULL message
    for i in (9, 10, 11, 12):
        assert r[i].voter_id is None and r[i].corrupt and r[i].unparseable


def test_quarantine_reasons(spark):
    good = vote_value("V1", "female", "C0", "2024-01-01 10:00:00")
    mistyped = vote_value("V2", "female", "C0", "2024-01-01 10:00:00", vote="1")
    rows = [record(v, i, i) for i, v in enumerate([good, None, "", "not json", mistyped])]
    bad = quarantine(decode_votes(records_df(spark, rows)), ["offset"]).orderBy("offset").collect()
    assert [(b.offset, b.reason) for b in bad] == [(1, "null_value"), (2, "unparseable"), (3, "unparseable"),
                                                   (4, "bad_field")]


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up bytes with a deliberately invalid UTF-8 byte.
    raw = b'{"voter_id": "V1", "voter_name": "Qu\xff"}'
    rows = text_records(records_df(spark, [record(raw, 0, 0, key="V1")])).collect()
    assert rows[0].value == raw.decode("utf-8", "replace")
    assert rows[0].key == "V1"


def test_text_around_an_object_is_refused_everywhere(spark, tmp_path):
    good = vote_value("V1", "female", "C0", "2024-01-01 10:00:00")
    # Made-up faults: text after the object, two objects, brackets that close a list the parser opened, single quotes.
    faulty = [good + tail for tail in ("]", "] junk", " xyz", good, "," + good, "],[", ",")] + [good.replace('"', "'"), f"[{good}]"]
    rows = records_df(spark, [record(v, i, i) for i, v in enumerate([good, f" {good}\n"] + faulty)])
    rows.write.parquet(f"{tmp_path}/vote_messages")
    rows.write.parquet(f"{tmp_path}/voter_messages")
    bad = set(range(2, 2 + len(faulty)))
    for job in (votes.decode_votes, voter_topic.decode_voters):
        assert {r.offset for r in job(spark, str(tmp_path)).where("corrupt").collect()} == bad
    for job in (votes.malformed_votes, voter_topic.malformed_voter_messages, live.stream_malformed_votes):
        assert {(r.offset, r.reason) for r in job(spark, str(tmp_path)).collect()} == {(i, "unparseable") for i in bad}
    assert {r.offset for r in votes.default_vote_weight(spark, str(tmp_path)).collect()} == {0, 1}
    parsed = votes.schemaless_votes(spark, str(tmp_path)).where("doc IS NOT NULL").select("offset").collect()
    assert {r.offset for r in parsed} == {0, 1, max(bad)}  # a list is one JSON value too
