"""Streams over landed Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ballotline.sinks import files

# Files count however old they are; by default a file stream skips those a week older than the newest.
ANY_AGE = "36500d"


def folder_and_name(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """The folder to read ``path`` from, and a file name if it is a single file.

    A table may be one file or a folder of them, whatever its name ends in.
    """
    path = path.rstrip("/")
    if files.is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return folder, name
    return path, None


def landed_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None,
                  options: dict | None = None) -> DataFrame:
    """``path`` as a stream from its oldest file; files that vanish before they are read are skipped."""
    folder, name = folder_and_name(spark, path)
    reader = (spark.readStream.schema(schema).option("ignoreMissingFiles", "true").option("maxFileAge", ANY_AGE))
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.options(**(options or {})).parquet(folder)
