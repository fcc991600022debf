"""Landed topics as folders, published offsets, failing streams, strict messages and bulk replies."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from ballotline.functions.json_fields import with_members
from ballotline.plans import votes
from ballotline.sinks.index import check_reply
from ballotline.sinks.topics import TopicSink, publish
from ballotline.sources.landed import landed_stream
from ballotline.sources.topics import TopicSource, read_record_stream
from ballotline.streaming.runner import await_all
from tests.builders import record, records_df, vote_value


def _values(spark, stream, checkpoint) -> list[str]:
    out = []
    query = (stream.writeStream.option("checkpointLocation", str(checkpoint))
             .foreachBatch(lambda df, _: out.extend(row.value for row in df.select("value").collect()))
             .trigger(availableNow=True).start())
    await_all([query])
    return sorted(bytes(value).decode() for value in out)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_a_folder_table_streams_like_a_single_file(spark, tmp_path, scheme):
    rows = [record(vote_value(f"V{i}", "female", "C0", "2024-01-01 10:00:00"), i, i) for i in range(9)]
    folder, single = tmp_path / "vote_messages.parquet", tmp_path / "one"
    records_df(spark, rows).repartition(3).write.parquet(str(folder))
    records_df(spark, rows).coalesce(1).write.parquet(str(single))
    part = next(p for p in os.listdir(single) if p.endswith(".parquet"))
    wanted = sorted(bytes(row[1]).decode() for row in rows)
    for i, path in enumerate((folder, single / part)):
        stream = read_record_stream(spark, TopicSource(path=f"{scheme}{path}"))
        assert _values(spark, stream, tmp_path / f"checkpoint-{i}") == wanted


def test_old_files_are_read(spark, tmp_path):
    folder = tmp_path / "landed"
    for days, value in ((20, "old"), (0, "new")):
        records_df(spark, [record(value, days, days)]).coalesce(1).write.mode("append").parquet(str(folder))
        if days:
            for name in os.listdir(folder):
                os.utime(folder / name, (time.time() - days * 86400,) * 2)
    schema = records_df(spark, []).schema
    assert _values(spark, landed_stream(spark, str(folder), schema), tmp_path / "checkpoint") == ["new", "old"]


def test_published_offsets_never_repeat(spark, tmp_path):
    sink = TopicSink("made_up", folder=str(tmp_path / "topic"))
    many = spark.range(0, 4100, 1, 2050).select(F.lit(None).cast("string").alias("key"), F.col("id").cast("string").alias("value"))
    few = many.limit(3)
    for batch_id, messages in ((0, many), (1, few), (600_000, few)):
        assert publish(messages, sink, batch_id)
    found = spark.read.parquet(sink.folder)
    assert found.select("offset").distinct().count() == found.count() == 4106
    ends = found.groupBy("batch_id").agg(F.min("offset"), F.max("offset")).orderBy("batch_id").collect()
    assert ends[0][2] < ends[1][1] and ends[1][2] < ends[2][1]


def test_one_failing_stream_stops_the_other(spark, tmp_path):
    def start(name, action):
        stream = spark.readStream.format("rate").load()
        return (stream.writeStream.queryName(name).option("checkpointLocation", str(tmp_path / name))
                .foreachBatch(action).start())

    def fail(df, batch_id):
        raise ValueError("made to fail")

    running, broken = start("running", lambda df, _: None), start("broken", fail)
    with pytest.raises(RuntimeError, match="broken failed"):
        await_all([running, broken], timeout_s=120)
    assert not running.isActive and not broken.isActive


def test_a_message_is_exactly_one_json_object(spark):
    good = '{"voter_id": "V1", "vote": 1}'
    texts = [good, good + " xyz", good + good, good + "," + good, "{'voter_id': 'V1'}", '{"voter_id": "a\tb"}', "[1]",
             '{"voter_id": "V1", "vote": "1"}', None]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    got = {row.i: row for row in with_members(df, "text", ["voter_id", "vote"], ["i"]).collect()}
    assert [got[i].unparseable for i in range(9)] == [False, True, True, True, True, True, True, False, False]
    assert got[7].corrupt and not got[0].corrupt and got[1].voter_id is None and got[7].voter_id == "V1"


@pytest.mark.parametrize("job", ["first_vote_wins", "repeat_voter_report", "unknown_candidate_votes"])
def test_filters_stay_above_the_parse(spark, sf001, job):
    plan = getattr(votes, job)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]


def test_a_refused_document_is_an_error():
    conflict = b'{"errors": true, "items": [{"index": {"error": {"type": "version_conflict_engine_exception"}}}]}'
    refused = b'{"errors": true, "items": [{"index": {"error": {"type": "mapper_parsing_exception"}}}, {"index": {}}]}'
    check_reply(b'{"errors": false, "items": []}')
    check_reply(conflict)
    with pytest.raises(RuntimeError, match="refused 1"):
        check_reply(refused)
