"""Batch jobs over the voter topic: decoding and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline import schemas, session
from ballotline.functions.text import utf8_text
from ballotline.operators.decode import decode_voters as decode, quarantine
from ballotline.plans.common import table
from ballotline.plans.sql_text import DECODED_VOTERS, UTF8_TEXT
from ballotline.sinks.tables import write_table

COORDINATES = ["partition", "offset", "timestamp"]


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = table(spark, tables_dir, "voter_messages")
    return decode(records.withColumn("key_text", utf8_text(F.col("key"))), keep=COORDINATES + ["key_text"])


def decode_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every voter-topic record parsed into the seven typed voter fields, flagged when corrupt."""
    return _decoded(spark, tables_dir).select(
        *COORDINATES, F.col("key_text").alias("key"), *schemas.VOTER_FIELDS, "corrupt")


DECODE_VOTERS_SQL = f"""
SELECT "partition", "offset", "timestamp", {UTF8_TEXT.format(col="key")} AS key,
       {", ".join(schemas.VOTER_FIELDS)}, corrupt
FROM ({DECODED_VOTERS}) AS d
"""


def malformed_voter_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voter records with a NULL, unparseable or mistyped value, with the reason, in their own table."""
    bad = quarantine(_decoded(spark, tables_dir), COORDINATES)
    path = write_table(bad, session.fresh_work_dir(spark, "malformed_voter_messages") + "/quarantine")
    return spark.read.parquet(path)


MALFORMED_VOTER_MESSAGES_SQL = f"""
SELECT "partition", "offset", "timestamp", value_text AS raw,
       CASE WHEN value_is_null THEN 'null_value' WHEN unparseable THEN 'unparseable' ELSE 'bad_field' END AS reason
FROM ({DECODED_VOTERS}) AS d
WHERE value_is_null OR corrupt
"""
