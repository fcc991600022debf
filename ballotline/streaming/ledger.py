"""The votes ledger: rows stored before a run plus micro-batches the run commits.

Stored rows are never rewritten.  Each micro-batch of accepted votes is
committed once under its batch id (see :mod:`ballotline.sinks.tables`); the
committed batch keeps the full vote record so it can be published, or
published again, after it is stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotline import schemas
from ballotline.operators.broadcast import bounded_broadcast
from ballotline.sinks import files
from ballotline.sinks.tables import batch_path, commit_batch, is_committed, read_committed


@dataclass(frozen=True)
class CommittedTable:
    """A folder of committed micro-batches with a declared row schema, split into folders by some columns if named."""

    folder: str
    schema: T.StructType
    split_by: tuple[str, ...] = ()

    def create_if_absent(self, spark: SparkSession) -> None:
        files.mkdirs(spark, self.folder)

    def commit(self, df: DataFrame, batch_id: int) -> bool:
        return commit_batch(df.select(*self.schema.fieldNames()), self.folder, batch_id, self.split_by)

    def has(self, spark: SparkSession, batch_id: int) -> bool:
        return is_committed(spark, self.folder, batch_id)

    def read(self, spark: SparkSession, below_batch: int | None = None) -> DataFrame:
        return read_committed(spark, self.folder, self.schema, below_batch)

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(batch_path(self.folder, batch_id))


@dataclass(frozen=True)
class Ledger:
    """``stored`` rows (a DataFrame with the ledger columns, or None) plus the
    ``appended`` batches of full vote records."""

    stored: DataFrame | None
    appended: CommittedTable

    def rows(self, spark: SparkSession) -> DataFrame:
        """The whole ledger: stored rows, then appended rows, four columns."""
        added = self.appended.read(spark).select(*schemas.LEDGER_FIELDS)
        if self.stored is None:
            return added
        return self.stored.select(*schemas.LEDGER_FIELDS).unionByName(added)

    def added_rows(self, spark: SparkSession) -> DataFrame:
        return self.appended.read(spark).select(*schemas.LEDGER_FIELDS)


def vote_record_schema() -> T.StructType:
    """A committed vote: the fifteen message fields and the record coordinates."""
    return T.StructType(list(schemas.VOTE_SCHEMA.fields) + [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ])


def reject_schema(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in columns] + [T.StructField("reason", T.StringType())])


# Most distinct voters of one micro-batch broadcast to the ledger scan.  A
# batch is bounded by its source's per-trigger limit; past this bound the
# ledger ids are shuffled and joined instead.
MAX_BATCH_VOTERS_BROADCAST = 2_000_000


def held_votes(batch: DataFrame, stored: DataFrame | None, appended: DataFrame,
               max_rows: int = MAX_BATCH_VOTERS_BROADCAST) -> DataFrame:
    """``voter_id, before_run, partition, offset`` of the batch's voters who already hold a vote, persisted.

    ``stored`` votes are from before the run, ``appended`` ones from its earlier
    batches, with the record that each came from.  All checks of a batch use this small table, so the ledger is read
    once per batch.  The batch's distinct voter ids are broadcast into a
    semi-join up to ``max_rows``: the ledger's id column is then scanned where
    it lies and never shuffled.
    """
    ids = appended.select("voter_id", F.lit(False).alias("before_run"), "partition", "offset")
    if stored is not None:
        ids = stored.select("voter_id", F.lit(True).alias("before_run")).unionByName(ids, allowMissingColumns=True)
    voters = batch.select("voter_id").where(F.col("voter_id").isNotNull()).distinct()
    return ids.join(bounded_broadcast(voters, max_rows), "voter_id", "left_semi").persist()
