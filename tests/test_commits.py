"""Batches of a table whose job stops while it writes, records or moves them."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from ballotline.sinks import files, tables

SCHEMA = "id bigint"


class Stopped(Exception):
    """Stands for a job that dies."""


def _ids(spark, table):
    return sorted(row.id for row in tables.read_committed(spark, table, spark.range(0).schema).collect())


def _stop_after(moved):
    """A rename that copies file by file, as object stores do, and stops after ``moved`` of them."""
    def rename(_spark, source, target):
        for path in sorted(Path(source).glob("part-*"))[:moved]:
            Path(target).mkdir(parents=True, exist_ok=True)
            shutil.copy(path, target)
        raise Stopped
    return rename


@pytest.mark.parametrize("moved", [0, 1, 3])
def test_half_moved_batch_is_completed(spark, tmp_path, monkeypatch, moved):
    table = str(tmp_path / "votes")
    tables.commit_batch(spark.range(5), table, 0)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "rename", _stop_after(moved))
        tables.commit_batch(spark.range(5, 25, numPartitions=4), table, 1)
    assert _ids(spark, table) == list(range(5 + 5 * moved))
    # The rows of the replay differ, as after a clock has moved on; those committed first stay.
    assert not tables.commit_batch(spark.range(100, 120), table, 1)
    assert _ids(spark, table) == list(range(25))
    assert tables.is_committed(spark, table, 1) and _ids(spark, table) == list(range(25))


def test_next_batch_completes_the_last_one(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "votes")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "rename", _stop_after(0))
        tables.commit_batch(spark.range(8, numPartitions=2), table, 0)
    assert tables.next_batch_id(spark, table) == 1
    assert _ids(spark, table) == list(range(8))


def test_batch_without_a_whole_record_is_written_again(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "votes")

    def half_written(_spark, path, text):
        Path(path).parent.mkdir(parents=True)
        Path(path).write_text(text[:len(text) // 2])
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_text", half_written)
        tables.commit_batch(spark.range(8), table, 0)
    assert not tables.is_committed(spark, table, 0) and _ids(spark, table) == []
    assert tables.commit_batch(spark.range(3), table, 0)
    assert _ids(spark, table) == [0, 1, 2]


def test_deleted_batch_is_written_again(spark, tmp_path):
    table = str(tmp_path / "votes")
    tables.commit_batch(spark.range(4), table, 0)
    shutil.rmtree(f"{table}/batch_id=0")
    assert not tables.is_committed(spark, table, 0)
    assert tables.commit_batch(spark.range(9), table, 0)
    assert _ids(spark, table) == list(range(9))


def test_half_moved_batch_reaches_a_stream_once(spark, tmp_path, monkeypatch):
    table, out = str(tmp_path / "votes"), str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "rename", _stop_after(1))
        tables.commit_batch(spark.range(20, numPartitions=4), table, 0)

    def read_new():
        (spark.readStream.schema(SCHEMA).parquet(table).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination())
        return sorted(row.id for row in spark.read.parquet(out).collect())

    assert read_new() == list(range(5))
    assert tables.is_committed(spark, table, 0)
    assert read_new() == list(range(20))
