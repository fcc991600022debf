"""Shared steps of the vector searches: usable rows, matrices and top lists."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector``: rows with an id and a vector whose components are all finite.

    Rows that repeat an id count as one vector, the smallest of them.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("vector"))
            .filter(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A float64 matrix of the column's vectors; shorter ones end in zeros."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if isinstance(array, pa.ChunkedArray):
        array = pa.concat_arrays(array.chunks) if array.num_chunks else pa.array([], pa.list_(pa.float64()))
    flat = array.flatten().to_numpy(zero_copy_only=False)
    sizes = array.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(array), width))
    if len(flat) == out.size:
        return flat.reshape(out.shape).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    out[np.repeat(np.arange(len(array)), sizes), np.arange(len(flat)) - np.repeat(starts, sizes)] = flat
    return out


def best_columns(scores: np.ndarray, k: int, resolution: float) -> np.ndarray:
    """Columns of each row's k highest scores; scores within ``resolution`` tie, and earlier columns win ties."""
    n = scores.shape[1]
    if n <= k:
        return np.broadcast_to(np.arange(n), scores.shape)
    ranked = np.round(scores / resolution) - np.arange(n) / n
    return np.argpartition(-ranked, k - 1, axis=1)[:, :k]


def ranked_lists(found: DataFrame, k: int, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best distinct entries per query, ties to the smaller id.

    ``found`` has at most k entries per query and searched block.
    """
    entry = F.struct((-F.col("score")).alias("cost"), "vec_id")
    return merged_lists(found.groupBy("query_id").agg(F.collect_set(entry).alias("entries")), k, score_type)


def merged_lists(found: DataFrame, k: int, score_type: str) -> DataFrame:
    """The same from rows that each hold a searched block's ``entries`` (cost, the negative score, and vec_id)."""
    entries = F.array_distinct(F.flatten(F.collect_list("entries")))
    best = found.groupBy("query_id").agg(F.slice(F.sort_array(entries), 1, k).alias("best"))
    listed = best.select("query_id", F.posexplode("best").alias("place", "entry"))
    return listed.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "entry.vec_id",
                         (-F.col("entry.cost")).cast(score_type).alias("score"))


def renamed(rows: DataFrame) -> DataFrame:
    """The same rows with columns of their own, to meet another selection of one table in a cogroup."""
    return rows.select(*[F.col(name).alias(name) for name in rows.columns])


def blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def block_of(id_column: str, count: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(count)).cast("int")
