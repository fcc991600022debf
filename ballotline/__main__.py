"""Command-line entry points, one per job; sources and sinks are parameters.

    python -m ballotline register --fetches F --stored-voters V --out ROOT [--stream]
    python -m ballotline record --voter-topic T [--voter-topic T2] --candidates C --stored-ledger L --out ROOT
    python -m ballotline tally --vote-topic T --out ROOT [--once-per-voter]
    python -m ballotline index --changelog CHANGELOG_FOLDER --out ROOT [--no-ids] [--endpoint URL]
    python -m ballotline query NAME --tables DIR --output PATH

With ``--kafka-servers S`` a job reads and publishes its topics on Kafka instead
of in folders: voters_topic, voting_topic, votes_per_candidate, votes_by_gender.
``--max-per-trigger N`` bounds a micro-batch, in records on Kafka, else in files.

Without ``--interval`` a streaming job processes what is retained and stops;
with it, the job keeps running on that trigger until stopped.  On a cluster,
submit ``ballotline/__main__.py`` with ``spark-submit`` and ship the package
with ``--py-files``.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace

from pyspark.sql import SparkSession

from ballotline import schemas, session
from ballotline.sinks.index import IndexSettings
from ballotline.sinks.topics import TopicSink
from ballotline.sources.topics import TopicSource
from ballotline.streaming import index, record, register, tally
from ballotline.streaming.ledger import CommittedTable
from ballotline.streaming.runner import await_all


_UI = {"enabled": False}


def _spark() -> SparkSession:
    """The job's session; the web UI stays off unless ``--ui`` is given."""
    builder = SparkSession.builder.appName("ballotline").config("spark.ui.enabled", str(_UI["enabled"]).lower())
    return session.configure(builder.getOrCreate())


def _topic(path: str | None, name: str, a) -> TopicSource:
    if a.kafka_servers:
        return TopicSource(topic=name, kafka_servers=a.kafka_servers, max_records_per_trigger=a.max_per_trigger)
    if not path:
        raise SystemExit(f"{name}: give its folder or --kafka-servers")
    return TopicSource(path=path, topic=name, max_files_per_trigger=a.max_per_trigger)


def cmd_register(a) -> None:
    spark = _spark()
    stored = spark.read.schema(schemas.VOTER_SCHEMA).parquet(a.stored_voters) if a.stored_voters else None
    out = register.RegistrationOutputs.under(a.out, stored, a.database)
    if a.kafka_servers:
        out = replace(out, topic=TopicSink("voters_topic", kafka_servers=a.kafka_servers))
    if a.stream:
        q = register.start_registration(spark, a.fetches, out, available_now=a.interval is None, interval=a.interval,
                                        max_files_per_trigger=a.max_per_trigger)
        await_all([q])
    else:
        fetches = spark.read.schema(schemas.PROFILE_SCHEMA).parquet(a.fetches)
        register.register(spark, fetches, out)
        if a.candidates:
            cands = spark.read.schema(schemas.CANDIDATE_SCHEMA).parquet(a.candidates)
            register.seed_if_empty(spark, cands, fetches, CommittedTable(f"{a.out}/candidates", schemas.CANDIDATE_SCHEMA))


def cmd_record(a) -> None:
    spark = _spark()
    stored = spark.read.schema(schemas.LEDGER_SCHEMA).parquet(a.stored_ledger) if a.stored_ledger else None
    out = record.outputs_under(a.out, stored)
    paths = [None] if a.kafka_servers else a.voter_topic or [None]
    voters = [_topic(path, "voters_topic", a) for path in paths]
    if a.kafka_servers:
        out = replace(out, votes=TopicSink("voting_topic", kafka_servers=a.kafka_servers))
    cands = spark.read.schema(schemas.CANDIDATE_SCHEMA).parquet(a.candidates)
    q = record.start_recording(spark, voters, cands, out, available_now=a.interval is None, interval=a.interval)
    await_all([q])


def cmd_tally(a) -> None:
    spark = _spark()
    out = tally.TallyOutputs.under(a.out)
    if a.kafka_servers:
        out = tally.TallyOutputs(TopicSink("votes_per_candidate", kafka_servers=a.kafka_servers),
                                 TopicSink("votes_by_gender", kafka_servers=a.kafka_servers),
                                 f"{a.out}/checkpoints")
    queries = tally.start_tally(spark, _topic(a.vote_topic, "voting_topic", a), out,
                                available_now=a.interval is None, interval=a.interval,
                                once_per_voter=a.once_per_voter)
    await_all(queries)


def cmd_index(a) -> None:
    spark = _spark()
    out = index.IndexOutputs.under(a.out, IndexSettings(document_ids=not a.no_ids), a.endpoint)
    if not (a.changelog or a.kafka_servers):
        raise SystemExit("votes_per_candidate: give its folder or --kafka-servers")
    changelog = TopicSink("votes_per_candidate", folder=None if a.kafka_servers else a.changelog,
                          kafka_servers=a.kafka_servers)
    q = index.start_index(spark, changelog, out, available_now=a.interval is None, interval=a.interval,
                          max_per_trigger=a.max_per_trigger)
    await_all([q])


def cmd_query(a) -> None:
    from ballotline.plans import (assignment, catalog, election, indexing, ledger, live, profiles, recording, recovery,
                                  registration, results, voter_topic, voters, votes)
    spark = _spark()
    for module in (votes, voter_topic, profiles, assignment, ledger, live, recording, registration,
                   indexing, election, catalog, results, voters, recovery):
        fn = getattr(module, a.name, None)
        if callable(fn) and not a.name.startswith("_"):
            fn(spark, a.tables).write.mode("errorifexists").parquet(a.output)
            return
    raise SystemExit(f"no job named {a.name}")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="ballotline", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--ui", action="store_true", help="start Spark's web UI for this job")
    sub = p.add_subparsers(dest="job", required=True)

    r = sub.add_parser("register", help="register voters from landed profile fetches")
    r.add_argument("--fetches", required=True)
    r.add_argument("--stored-voters")
    r.add_argument("--candidates", help="stored candidates; seeded from fetches when empty")
    r.add_argument("--out", required=True)
    r.add_argument("--database", help="enter the tables in the catalog under this database")
    r.add_argument("--stream", action="store_true")
    r.set_defaults(run=cmd_register)

    v = sub.add_parser("record", help="turn each voter on the voter topic into one vote")
    v.add_argument("--voter-topic", action="append")
    v.add_argument("--candidates", required=True)
    v.add_argument("--stored-ledger")
    v.add_argument("--out", required=True)
    v.set_defaults(run=cmd_record)

    t = sub.add_parser("tally", help="keep the two running tallies over the vote topic")
    t.add_argument("--vote-topic")
    t.add_argument("--out", required=True)
    t.add_argument("--once-per-voter", action="store_true",
                   help="leave out repeated messages of a voter, as after a repeated publish")
    t.set_defaults(run=cmd_tally)

    i = sub.add_parser("index", help="copy per-candidate tally updates into the search index")
    i.add_argument("--changelog")
    i.add_argument("--out", required=True)
    i.add_argument("--no-ids", action="store_true")
    i.add_argument("--endpoint")
    i.set_defaults(run=cmd_index)

    for job in (r, v, t, i):
        job.add_argument("--kafka-servers")
        job.add_argument("--max-per-trigger", type=int)
        job.add_argument("--interval")

    q = sub.add_parser("query", help="run one batch job over a folder of tables and write its result")
    q.add_argument("name")
    q.add_argument("--tables", required=True)
    q.add_argument("--output", required=True)
    q.set_defaults(run=cmd_query)

    args = p.parse_args(argv)
    _UI["enabled"] = args.ui
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
