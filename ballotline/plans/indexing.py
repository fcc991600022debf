"""Indexing jobs: the per-candidate changelog copied into the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotline import session
from ballotline.plans.live import vote_topic
from ballotline.sinks.index import IndexSettings
from ballotline.streaming import index, tally as live


def run_tally_and_index(spark: SparkSession, tables_dir: str, name: str,
                        settings: IndexSettings = IndexSettings()) -> index.IndexOutputs:
    session.configure(spark)
    root = session.fresh_work_dir(spark, name)
    tallies = live.TallyOutputs.under(root)
    live.run_tally(spark, vote_topic(tables_dir), tallies, ("per_candidate",))
    out = index.IndexOutputs.under(root, settings)
    index.run_index(spark, tallies.per_candidate, out)
    return out


def index_tally_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index read back with document ids on: latest total per candidate group."""
    out = run_tally_and_index(spark, tables_dir, "index_tally_updates")
    return index.read_index(spark, out)


def index_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index with document ids off: every tally update kept as a document."""
    out = run_tally_and_index(spark, tables_dir, "index_history", IndexSettings(document_ids=False))
    return index.read_index(spark, out)


def index_bulk_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bulk request bodies that carried each micro-batch of updates to the index."""
    out = run_tally_and_index(spark, tables_dir, "index_bulk_requests")
    return out.bodies.read(spark).select("batch_id", "chunk", "documents", "body")
