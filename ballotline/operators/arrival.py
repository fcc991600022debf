"""Checks that depend on arrival order: late votes, duplicate deliveries.

Arrival order is timestamp, then partition, then offset.  No step here puts
the whole topic in one window partition: a running maximum over arrival order
is computed per arrival-time bucket, with bucket edges taken from quantiles,
plus a prefix over the (few) bucket maxima.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotline import schemas
from ballotline.operators.broadcast import bounded_broadcast

POSITION = schemas.ARRIVAL_ORDER

# Most hashes of repeated messages sent to every task, at 8 bytes each.
MAX_HASHES_BROADCAST = 2_000_000


def _with_bucket(records: DataFrame, bounds: list[float]) -> DataFrame:
    """Add ``__bucket``, the index of the arrival bucket holding ``__ts``.

    Spark ML's Bucketizer finds the bucket by binary search over the edges,
    inside the JVM, so the cost per row stays logarithmic in the bucket count.
    Microsecond timestamps are exact as doubles (below 2**53).
    """
    if not bounds:
        return records.withColumn("__bucket", F.lit(0))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf")] + [float(b) for b in bounds] + [float("inf")]
    with_double = records.withColumn("__ts_double", F.col("__ts").cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="__ts_double", outputCol="__bucket_double")
    out = bucketizer.transform(with_double)
    # An integer id, so partitioning on it is not wrapped in float normalization.
    return out.withColumn("__bucket", F.col("__bucket_double").cast("int")).drop("__ts_double", "__bucket_double")


def late_rows(decoded: DataFrame, carry: list[str], delay_seconds: int = 60,
              buckets: int | None = None, before=None) -> DataFrame:
    """Rows whose voting_time is more than ``delay_seconds`` behind the largest
    voting_time of all rows before them in arrival order.

    ``decoded`` needs the arrival columns, voting_time and ``carry``.  Output:
    ``carry``, voting_time and lag_seconds, one row per late row with copies of
    one record repeated.  NULL voting times are never late and do not move the
    maximum.  ``before`` is the largest voting_time of rows that arrived
    before all of ``decoded`` (earlier micro-batches), if any.
    """
    spark = decoded.sparkSession
    cols = list(dict.fromkeys(POSITION + carry + ["voting_time"]))
    # Copies of one record share a position; count them once.
    records = decoded.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
    records = records.withColumn("__ts", F.unix_micros("timestamp"))

    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(records.approxQuantile("__ts", probs, 1.0 / (4 * n)))) if n > 1 else []
    records = _with_bucket(records, bounds)

    # Prefix maximum over the bucket maxima: at most n rows.
    per_bucket = records.groupBy("__bucket").agg(F.max("voting_time").alias("__bucket_max"))
    prefix_w = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("__bucket", F.max("__bucket_max").over(prefix_w).alias("__before_bucket"))

    within_w = (Window.partitionBy("__bucket").orderBy(*POSITION)
                .rowsBetween(Window.unboundedPreceding, -1))
    # Range partitioning on the bucket id gives each task about one bucket
    # (hashing n ids into n partitions would leave some with several) and
    # already satisfies the window's clustering, so no second exchange runs.
    ranked = (records.repartitionByRange(n, "__bucket")
              .join(F.broadcast(prefix), "__bucket", "left")
              .withColumn("__within", F.max("voting_time").over(within_w)))
    max_before = F.greatest(F.col("__before_bucket"), F.col("__within"))
    if before is not None:
        max_before = F.greatest(max_before, F.lit(before).cast("timestamp"))
    lag = (F.unix_micros(max_before) - F.unix_micros("voting_time")).cast("bigint")
    late = ranked.where(F.col("voting_time").isNotNull() & max_before.isNotNull()
                        & (lag > F.lit(delay_seconds * 1_000_000)))
    return late.select(
        *cols, F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
        F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))).alias("__copy"),
    ).drop("__copy")


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Groups of records with the same key and value bytes, delivered twice or more.

    First only hashes are counted, one number per message; messages whose hash
    occurs once are dropped where they lie if the others' hashes can be
    broadcast.  The rest is compared byte for byte, in two partial aggregates:
    per landed record (absorbs re-landed copies on the map side), then per (key,
    value).  copies counts rows, records counts distinct (partition, offset).
    """
    hashed = records.withColumn("__hash", F.xxhash64("key", "value"))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__hash")
    suspects = hashed.join(bounded_broadcast(repeated, MAX_HASHES_BROADCAST), "__hash", "left_semi")
    per_record = (suspects.groupBy("key", "value", "topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.min("timestamp").alias("first_timestamp"),
                       F.max("timestamp").alias("last_timestamp")))
    return (per_record.groupBy("key", "value")
            .agg(F.sum("copies").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("first_timestamp").alias("first_timestamp"),
                 F.max("last_timestamp").alias("last_timestamp"))
            .where(F.col("copies") >= 2))
