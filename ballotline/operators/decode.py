"""Decode landed topic records into typed vote and voter rows.

Every input row gives one output row: nothing is dropped here.  Rows whose
content is missing or does not fit are flagged, and :func:`quarantine` turns
the flags into a reason per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.functions.json_fields import with_members
from ballotline.functions.text import utf8_text

COORDINATES = ["partition", "offset", "timestamp"]


def spread_for_parsing(records: DataFrame) -> DataFrame:
    """Spread a batch input over the cluster before the JSON parse when it
    arrives in fewer splits than there are cores.

    Parsing is the costly step; a topic landed as a few large, unsplittable
    files would otherwise be parsed by a few tasks.  The round-robin
    exchange moves raw bytes once.  Inputs already split more finely than
    the cluster's parallelism, and streams, are left as they are.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores)


def decode_records(records: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Parse each record's value into ``fields``, keeping the ``keep`` columns.

    Adds ``value_is_null``, ``corrupt`` and ``unparseable``.  Pass only the
    fields a query needs: the parser then skips the other members.
    """
    keep = list(COORDINATES if keep is None else keep)
    records = spread_for_parsing(records.select(*dict.fromkeys(keep + ["value"])))
    text = records.select(*keep, utf8_text(F.col("value")).alias("value_text"))
    out = with_members(text, "value_text", fields, keep + ["value_text"])
    return out.withColumn("value_is_null", F.col("value_text").isNull())


def decode_votes(records: DataFrame, fields: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """Vote messages as the fifteen typed vote fields (or the ``fields`` given)."""
    return decode_records(records, list(schemas.VOTE_FIELDS if fields is None else fields), keep)


def decode_voters(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Voter messages as the seven typed voter fields."""
    return decode_records(records, list(schemas.VOTER_FIELDS), keep)


def quarantine(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with a NULL, unreadable or mistyped value, with the reason.

    reason is 'null_value', 'unparseable' (empty or not one JSON object) or
    'bad_field' (parses, but a member does not fit).  raw is the value text.
    """
    reason = (F.when(F.col("value_is_null"), F.lit("null_value"))
              .when(F.col("unparseable"), F.lit("unparseable"))
              .when(F.col("corrupt"), F.lit("bad_field")))
    return (decoded.where(F.col("value_is_null") | F.col("corrupt"))
            .select(*keep, F.col("value_text").alias("raw"), reason.alias("reason")))
