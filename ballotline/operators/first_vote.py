"""One vote per voter: the first message of each voter wins.

"First" is arrival order: timestamp, then partition, then offset.  Copies of
one landed record share a position, and exactly one copy can be accepted.

The earliest row per voter is found with ``min(struct(position, ...))``, which
aggregates partially on the map side: a voter who sends a large share of all
messages costs one row per map task in the shuffle, never one task holding
all of that voter's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.operators.membership import with_membership

POSITION = schemas.ARRIVAL_ORDER


def first_rows(rows: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """The earliest row per non-NULL ``key`` by ``order``, with ``columns``."""
    order = list(dict.fromkeys(order))
    carried = [c for c in dict.fromkeys(columns) if c != key and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + carried])).alias("__first")
    return (rows.where(F.col(key).isNotNull())
            .groupBy(key).agg(first)
            .select(key, *[F.col(f"__first.{c}").alias(c) for c in order + carried]))


def accepted_votes(votes: DataFrame, stored_voter_ids: DataFrame | None, columns: list[str]) -> DataFrame:
    """First vote of each voter, unless a vote of that voter is already stored.

    ``votes`` needs voter_id and the arrival columns; ``stored_voter_ids`` is
    a one-column DataFrame of voter_id (NULLs are ignored).
    """
    firsts = first_rows(votes, "voter_id", POSITION, columns)
    if stored_voter_ids is None:
        return firsts
    stored = stored_voter_ids.select("voter_id").where(F.col("voter_id").isNotNull())
    return firsts.join(stored, "voter_id", "left_anti")


def rejected_votes(votes: DataFrame, stored_voter_ids: DataFrame | None, columns: list[str],
                   earlier_voter_ids: DataFrame | None = None) -> DataFrame:
    """Every row not accepted, each copy counted, with the first reason that applies.

    'no_voter' (voter_id NULL), 'already_stored' (a vote of the voter was
    stored before the run) or 'repeat' (an earlier row -- in this batch, or
    accepted from an earlier batch listed in ``earlier_voter_ids`` -- or
    another copy of the accepted row).

    Rows are joined once to a one-row-per-voter summary.  Rows without a
    voter id get a join key spread by offset, so they never match and never
    pile into one partition; adaptive execution splits the partition of a
    voter who sends most messages.  Copies of one record are then counted by
    a partial aggregate per record, which emits each rejected row as many
    times as it was landed (one fewer for the accepted record).
    """
    firsts = first_rows(votes, "voter_id", POSITION, [])
    summary = firsts.select(F.col("voter_id").alias("__key"), *[F.col(c).alias(f"__first_{c}") for c in POSITION])
    if stored_voter_ids is not None:
        summary = with_membership(summary, "__key", stored_voter_ids, "voter_id", "__stored")
    else:
        summary = summary.withColumn("__stored", F.lit(False))
    if earlier_voter_ids is not None:
        summary = with_membership(summary, "__key", earlier_voter_ids, "voter_id", "__earlier")
    else:
        summary = summary.withColumn("__earlier", F.lit(False))

    join_key = F.coalesce(F.col("voter_id"), F.concat(F.lit("\u0000"), F.col("offset").cast("string")))
    flagged = votes.withColumn("__key", join_key).join(summary, "__key", "left")
    at_first = F.lit(True)
    for c in POSITION:
        at_first = at_first & (F.col(c) == F.col(f"__first_{c}"))
    reason = (F.when(F.col("voter_id").isNull(), F.lit("no_voter"))
              .when(F.coalesce(F.col("__stored"), F.lit(False)), F.lit("already_stored"))
              .when(~at_first | F.coalesce(F.col("__earlier"), F.lit(False)), F.lit("repeat")))
    per_record = (flagged.groupBy(*dict.fromkeys(POSITION + columns), reason.alias("__reason"))
                  .agg(F.count(F.lit(1)).alias("__n")))
    emitted = F.when(F.col("__reason").isNull(), F.col("__n") - 1).otherwise(F.col("__n")).cast("int")
    return (per_record.where(emitted > 0)
            .select(*columns, F.explode(F.array_repeat(F.coalesce(F.col("__reason"), F.lit("repeat")), emitted)).alias("reason")))
