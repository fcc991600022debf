"""Which votes count: at most one per voter, over the ledger and the vote topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.operators.first_vote import accepted_votes, first_rows


def stored_per_voter(ledger: DataFrame) -> DataFrame:
    """The ledger row that counts for each voter id, as the four ledger columns.

    A ledger should hold a voter once.  If it holds more rows, the earliest
    counts, then the smallest candidate id, then the smallest weight, NULLs last.
    """
    order = []
    for column in ("voting_time", "candidate_id", "vote"):
        ledger = ledger.withColumn(f"no_{column}", F.col(column).isNull())
        order += [f"no_{column}", column]
    return first_rows(ledger, "voter_id", order, []).select(*schemas.LEDGER_FIELDS)


def counted_votes(ledger: DataFrame, votes: DataFrame) -> DataFrame:
    """``voter_id, candidate_id, vote`` of every vote that counts.

    A voter's stored vote counts, else the first message among the decoded
    ``votes``.  Stored votes without a voter id all count.
    """
    columns = ["voter_id", "candidate_id", "vote"]
    unnamed = ledger.where(F.col("voter_id").isNull())
    new = accepted_votes(votes, ledger, columns)
    return (stored_per_voter(ledger).select(*columns).unionByName(unnamed.select(*columns))
            .unionByName(new.select(*columns)))
