"""Tables written as Parquet folders, and micro-batches committed exactly once.

A committed table is a folder of ``batch_id=N`` sub-folders.  A batch is

1. written to a staging folder, which readers ignore since its name starts with ``_``;
2. committed by a record in ``_commits`` that names its files;
3. renamed into place.

A batch id already committed is skipped, so a micro-batch that ``foreachBatch``
delivers twice is stored once.

Some stores rename a folder by copying one file after the other.  If a job
stops in the middle, its next run moves the rest of the files that the record
names.  Until then readers see a part of the batch, but never a row twice, and
a stream over the table gets the rest as new files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotline.sinks import files


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new Parquet table at ``path`` (which must not exist)."""
    df.write.mode("errorifexists").parquet(path)
    return path


def sql_text(text: str) -> str:
    """``text`` as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def declare_table(spark: SparkSession, name: str, folder: str, schema: T.StructType,
                  defaults: dict[str, str] | None = None) -> None:
    """Enter the committed table in ``folder`` in the session's catalog as ``name`` if that is absent.

    The table has exactly the columns of ``schema``, whatever else its files
    hold, and can be queried before anything is stored.  ``defaults`` gives
    columns their default as SQL, for rows inserted without them.  A session
    that has read the table needs ``REFRESH TABLE`` to see batches committed since.
    """
    files.mkdirs(spark, folder)
    columns = [f"`{field.name}` {field.dataType.simpleString()}"
               + (f" DEFAULT {defaults[field.name]}" if field.name in (defaults or {}) else "")
               for field in schema.fields]
    # Looking files up recursively keeps the batches' folder names from becoming a column.
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION {sql_text(folder)}")


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={int(batch_id)}"


def _staging_path(table: str, name: str) -> str:
    return f"{table.rstrip('/')}/_staging/{name}"


def _record_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/_commits/{int(batch_id)}"


def next_batch_id(spark: SparkSession, table: str) -> int:
    """One above the highest batch id committed to ``table``, whose batch is whole afterwards."""
    ids = [int(name.partition("=")[2]) for name in files.list_names(spark, table) if name.startswith("batch_id=")]
    ids += [int(name) for name in files.list_names(spark, f"{table.rstrip('/')}/_commits") if name.isdigit()]
    if not ids:
        return 0
    is_committed(spark, table, max(ids))
    return max(ids) + 1


def is_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether the batch is stored.  If a job stopped while it moved the batch into place, the rest is moved now.

    For the table's writer only: a batch that another job is moving isn't to be touched.
    """
    target = batch_path(table, batch_id)
    try:
        record = json.loads(files.read_text(spark, _record_path(table, batch_id)) or "{}")
    except json.JSONDecodeError:  # the job stopped while it wrote the record
        record = {}
    absent = set(record.get("files", ())) - set(files.list_files(spark, target)) if record else set()
    if absent:
        staging = _staging_path(table, record["staged"])
        if absent <= set(files.list_files(spark, staging)):  # else the batch was deleted after it had been stored
            for name in sorted(absent):
                files.rename(spark, f"{staging}/{name}", f"{target}/{name}")
    return files.exists(spark, target)


def commit_batch(df: DataFrame, table: str, batch_id: int, split_by: list[str] = ()) -> bool:
    """Store ``df`` as batch ``batch_id`` of ``table`` unless already stored.

    ``split_by`` names columns that get a folder per value.  Returns True when
    this call stored the batch.  With a single writer per table, a replayed
    batch id adds nothing.
    """
    spark = df.sparkSession
    if is_committed(spark, table, batch_id):
        return False
    name = f"{int(batch_id)}-{uuid.uuid4().hex}"
    staging = _staging_path(table, name)
    df.write.mode("errorifexists").partitionBy(*split_by).parquet(staging)
    record = {"staged": name, "files": files.list_files(spark, staging)}
    files.write_text(spark, _record_path(table, batch_id), json.dumps(record))
    moved = files.rename(spark, staging, batch_path(table, batch_id))
    if not moved:
        files.remove_own(spark, staging)
    return moved


def read_committed(spark: SparkSession, table: str, schema: T.StructType,
                   below_batch: int | None = None) -> DataFrame:
    """All committed batches of ``table`` (optionally only ids below a bound),
    with a ``batch_id`` column; empty when nothing is committed yet."""
    names = [n for n in files.list_names(spark, table) if n.startswith("batch_id=")]
    with_id = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not names:
        return spark.createDataFrame([], with_id)
    df = spark.read.schema(with_id).option("basePath", table).parquet(table)
    if below_batch is not None:
        df = df.where(F.col("batch_id") < F.lit(int(below_batch)))
    return df
