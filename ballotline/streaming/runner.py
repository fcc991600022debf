"""Starting, awaiting and stopping streaming queries together."""

from __future__ import annotations

import time

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


def await_all(queries: list[StreamingQuery], timeout_s: float | None = None, poll_s: float = 0.2) -> None:
    """Wait until every query ends; fail as soon as any one fails.

    Awaiting queries one after the other would miss a failure of the second
    while the first still runs.  On a failure the others are stopped and the
    error is raised.
    """
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                # Activity first: a query that fails between the two checks still shows its error.
                active = q.isActive
                err = q.exception()
                if err is not None:
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
                if not active:
                    pending.remove(q)
            if pending:
                if deadline is not None and time.monotonic() > deadline:
                    raise TimeoutError("streaming queries did not finish in time")
                try:
                    pending[0].awaitTermination(poll_s)
                except StreamingQueryException:
                    pass  # reported with the query's name by the next check
    finally:
        for q in pending:
            if q.isActive:
                q.stop()


def trigger_options(available_now: bool, interval: str | None) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    if available_now:
        return {"availableNow": True}
    if interval:
        return {"processingTime": interval}
    return {}


def start_with_state_partitions(spark, writer, partitions: int | None, extra_conf: dict | None = None):
    """Start ``writer`` with ``partitions`` shuffle (and state) partitions.

    A streaming query takes its settings when it starts and keeps the
    partition count in its checkpoint afterwards; adaptive coalescing does not
    apply to stateful streaming shuffles.  Aggregates whose state is small
    whatever the data size (a few groups per candidate) start with few
    partitions instead of the session default.
    """
    conf = dict(extra_conf or {})
    if partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(int(partitions))
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def start_parquet_append(stream, path: str, checkpoint: str, available_now: bool = True,
                         interval: str | None = None):
    """Append a stream to a Parquet table with Spark's file sink.

    The sink records each committed micro-batch in the table's
    ``_spark_metadata`` log (compacted periodically by Spark), and readers of
    the folder see only committed files, so a replayed batch adds nothing.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    trig = trigger_options(available_now, interval)
    if trig:
        writer = writer.trigger(**trig)
    return writer.start()
