"""Assign each voter a candidate and merge the candidate's columns into the record.

The candidates are read once into a snapshot at the start of a job, so every
micro-batch and every restart sees the same candidates in the same slots.
A ballot has few candidates: the snapshot is held as literal arrays in the
plan (no join, no shuffle) after checking its size.  Past that bound the
voters are joined to the numbered candidates on the slot instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.functions.assignment import DEFAULT_SEED, slot_of
from ballotline.functions.times import utc_text, whole_seconds
from ballotline.operators.numbering import global_row_number

# Largest ballot kept in the plan as literals.
MAX_LITERAL_CANDIDATES = 10_000


class NoCandidatesError(RuntimeError):
    """Raised before any vote is assigned when the candidates table is empty."""


@dataclass(frozen=True)
class CandidateSnapshot:
    """Candidates in id order (code-point order); slot i is the i-th of them.

    ``rows`` holds the snapshot when it is small enough to inline; otherwise
    ``numbered`` is the candidates table with a 0-based ``slot`` column.
    """

    count: int
    rows: tuple | None
    numbered: DataFrame | None

    @staticmethod
    def take(candidates: DataFrame, max_literal: int = MAX_LITERAL_CANDIDATES) -> "CandidateSnapshot":
        head = candidates.select(*schemas.CANDIDATE_FIELDS).limit(max_literal + 1).collect()
        if not head:
            raise NoCandidatesError("the candidates table has no rows; no vote can be assigned")
        if len(head) <= max_literal:
            rows = tuple(sorted((tuple(r) for r in head), key=lambda r: (r[0] is None, r[0] or "")))
            return CandidateSnapshot(len(rows), rows, None)
        numbered = global_row_number(candidates.select(*schemas.CANDIDATE_FIELDS), ["candidate_id"], "slot")
        numbered = numbered.withColumn("slot", (F.col("slot") - 1).cast("int"))
        return CandidateSnapshot(numbered.count(), None, numbered)

    @staticmethod
    def take_once(candidates: DataFrame, folder: str, max_literal: int = MAX_LITERAL_CANDIDATES) -> "CandidateSnapshot":
        """The snapshot a job took when it first started, kept in ``folder``.

        The first start takes the snapshot and stores it; every restart reads
        the stored one, so a voter keeps the same candidate across restarts
        even if the candidates table changes meanwhile.
        """
        from ballotline.sinks import tables

        spark = candidates.sparkSession
        if not tables.is_committed(spark, folder, 0):
            snap = CandidateSnapshot.take(candidates, max_literal)
            tables.commit_batch(snap.as_dataframe(spark), folder, 0)
        stored = spark.read.parquet(tables.batch_path(folder, 0)).drop("slot")
        return CandidateSnapshot.take(stored, max_literal)

    def _literal(self, field: str) -> Column:
        i = schemas.CANDIDATE_FIELDS.index(field)
        dtype = "int" if field == "candidate_age" else "string"
        return F.array(*[F.lit(r[i]).cast(dtype) for r in self.rows])

    def assign(self, df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Add ``slot`` and ``candidate_id`` for each row's voter_id."""
        slot = slot_of(F.col("voter_id"), self.count, seed)
        out = df.withColumn("slot", slot)
        if self.rows is not None:
            return out.withColumn("candidate_id", F.element_at(self._literal("candidate_id"), F.col("slot") + 1))
        return out.join(self.numbered.select("slot", "candidate_id"), "slot", "left")

    def enrich(self, df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Add the six candidate columns of each row's assigned candidate.

        Candidate columns replace voter columns of the same name.
        """
        slot = slot_of(F.col("voter_id"), self.count, seed)
        base = df.drop(*[c for c in schemas.CANDIDATE_FIELDS if c in df.columns])
        if self.rows is not None:
            pos = slot + 1
            return base.withColumns({f: F.element_at(self._literal(f), pos) for f in schemas.CANDIDATE_FIELDS})
        return (base.withColumn("slot", slot)
                .join(self.numbered, "slot", "left").drop("slot"))

    def as_dataframe(self, spark) -> DataFrame:
        """The snapshot as a DataFrame with its slot."""
        if self.rows is not None:
            data = [(i,) + tuple(r) for i, r in enumerate(self.rows)]
            return spark.createDataFrame(data, "slot int, " + schemas.CANDIDATE_SCHEMA.simpleString()[7:-1].replace(":", " "))
        return self.numbered


def stamp(df: DataFrame, now: Column) -> DataFrame:
    """Add the vote time, ``now`` truncated to the second, its UTC text, and a weight of 1."""
    t = whole_seconds(now)
    return df.withColumns({
        "voting_time": t,
        "voting_time_text": utc_text(t),
        "vote": F.lit(1).cast("int"),
    })
