"""Global row numbers without moving all rows to one partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotline import session

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's index within its partition below it.
_ROW_BITS = 33


def global_row_number(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number rows 1..n by ``order`` across the whole DataFrame.

    Rows are range-partitioned and sorted within each partition, so a row's
    index inside its partition comes from ``monotonically_increasing_id``
    with no window and no second shuffle.  Each partition counts its rows,
    and a prefix sum over those counts (one row per partition, broadcast)
    gives each partition's first number.
    """
    cols = [F.col(c) for c in order]
    ranged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__idx", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)))
    # Partition ids and indexes must stay fixed between counting and
    # numbering: write the ranged rows to the shared checkpoint folder once.
    session.checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__base"))
    return (ranged.join(F.broadcast(offsets), "__pid")
            .withColumn(name, F.col("__base") + F.col("__idx") + F.lit(1))
            .drop("__pid", "__idx", "__base"))
