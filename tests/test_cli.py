"""The command-line entry points, run in-process on the test session."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.__main__ import main
from ballotline.plans import votes
from ballotline.sinks.tables import read_committed
from ballotline.sinks.topics import TopicSink, publish
from ballotline.sources.topics import TopicSource
from ballotline.streaming import index, record, tally


def test_query_writes_the_job_result(spark, sf001, tmp_path):
    out = str(tmp_path / "vpc")
    main(["query", "votes_per_candidate", "--tables", sf001, "--output", out])
    def key(row):
        return tuple((v is None, v) for v in row)

    got = sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=key)
    want = sorted((tuple(r) for r in votes.votes_per_candidate(spark, sf001).collect()), key=key)
    assert got == want


def test_tally_then_index(spark, sf001, tmp_path):
    root = str(tmp_path / "jobs")
    main(["tally", "--vote-topic", os.path.join(sf001, "vote_messages.parquet"), "--out", f"{root}/tally"])
    changelog = f"{root}/tally/topics/votes_per_candidate"
    assert read_committed(spark, changelog, schemas.RECORD_SCHEMA).count() > 0
    main(["index", "--changelog", changelog, "--out", f"{root}/index"])
    docs = spark.read.parquet(f"{root}/index/index_documents").count()
    assert docs > 0


def test_register_and_record(spark, sf001, tmp_path):
    root = str(tmp_path / "jobs")
    main(["register", "--fetches", os.path.join(sf001, "profile_responses.parquet"),
          "--stored-voters", os.path.join(sf001, "registered_voters.parquet"),
          "--candidates", os.path.join(sf001, "candidates.parquet"), "--out", f"{root}/reg"])
    for name in ("candidates", "voters", "ledger"):
        assert os.path.isdir(f"{root}/reg/{name}")
    main(["record", "--voter-topic", os.path.join(sf001, "voter_messages.parquet"),
          "--voter-topic", f"{root}/reg/topics/voters_topic",
          "--candidates", os.path.join(sf001, "candidates.parquet"),
          "--stored-ledger", os.path.join(sf001, "ledger_votes.parquet"), "--out", f"{root}/rec"])
    ledger = spark.read.parquet(f"{root}/rec/ledger")
    ids = [r.voter_id for r in ledger.collect()]
    assert ids and len(ids) == len(set(ids))


BROKER = "broker:9092"


def test_a_job_without_its_topic_says_so(spark, tmp_path):
    for job in ("tally", "index"):
        with pytest.raises(SystemExit, match="--kafka-servers"):
            main([job, "--out", str(tmp_path)])


def test_votes_published_twice_count_once(spark, tmp_path):
    # Made-up votes: eleven voters, one of them four years early, and two messages without a voter id.
    time = F.when(F.col("id") == 10, "2020-01-01 00:00:00").otherwise("2024-01-01 00:00:00")
    cast = spark.range(0, 13, 1, 1).select(
        F.when(F.col("id") < 11, F.col("id").cast("string")).alias("voter_id"), F.lit("c1").alias("candidate_id"),
        F.lit("Candidate").alias("candidate_name"), time.alias("voting_time"),
        F.lit(1).alias("vote"))
    messages = cast.select(F.col("voter_id").alias("key"), F.to_json(F.struct("*")).alias("value"))
    topic = TopicSink("voting_topic", folder=str(tmp_path / "topic"))
    publish(messages.where("key is null or key <> '10'"), topic, 0)
    publish(messages.where("key is not null"), topic, 1)
    publish(messages.where("key is not null"), topic, 2)
    out = tally.TallyOutputs.under(str(tmp_path / "tally"))
    source = TopicSource(path=topic.folder, max_files_per_trigger=1)
    tally.await_all(tally.start_tally(spark, source, out, once_per_voter=True))
    assert [row["votes"] for row in tally.final_candidate_totals(spark, out).collect()] == [13]


def test_index_reads_its_changelog_from_kafka(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "changelog")
    publish(spark.createDataFrame([('{"candidate_id":"c1","votes":3}',)], "value string"),
            TopicSink("votes_per_candidate", folder=folder), 0)
    asked = []

    def landed(spark, source):
        asked.append(source)
        landed = spark.readStream.schema(schemas.RECORD_SCHEMA).parquet(f"{folder}/batch_id=0")
        return landed.withColumn("headers", F.expr("array(struct('batch_id' AS key, CAST('12' AS BINARY) AS value))"))

    monkeypatch.setattr(index, "read_record_stream", landed)
    out = index.IndexOutputs.under(str(tmp_path / "index"))
    index.run_index(spark, TopicSink("votes_per_candidate", kafka_servers=BROKER), out)
    assert asked == [TopicSource(topic="votes_per_candidate", kafka_servers=BROKER, options={"includeHeaders": "true"})]
    assert [row["version"] for row in out.documents.read(spark).collect()] == [12]
    assert [row["votes"] for row in index.read_index(spark, out).collect()] == [3]
