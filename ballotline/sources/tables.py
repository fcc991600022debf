"""Stored tables, kept as Parquet under one folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ballotline import schemas

# Table name -> declared schema, for the tables the jobs read and write.
DECLARED = {
    "candidates": schemas.CANDIDATE_SCHEMA,
    "registered_voters": schemas.VOTER_SCHEMA,
    "ledger_votes": schemas.LEDGER_SCHEMA,
    "profile_responses": schemas.PROFILE_SCHEMA,
    "voter_messages": schemas.RECORD_SCHEMA,
    "vote_messages": schemas.RECORD_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored table: ``<dir>/<name>.parquet`` or ``<dir>/<name>``."""
    base = tables_dir.rstrip("/")
    single = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(single):
        return single
    return f"{base}/{name}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, so no inference pass runs."""
    schema = DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
