"""Shared readers for the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotline import session
from ballotline.operators.decode import decode_voters, decode_votes
from ballotline.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_table(spark, tables_dir, name)


def decoded_votes(spark: SparkSession, tables_dir: str, fields: list[str] | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """The vote topic, decoded; ``fields`` narrows what the parser extracts."""
    return decode_votes(table(spark, tables_dir, "vote_messages"), fields, keep)


def decoded_voters(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return decode_voters(table(spark, tables_dir, "voter_messages"), keep)
