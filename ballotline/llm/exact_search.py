"""Exact top-k inner products of a query set, by a three-phase uniform threshold.

A score is the sum of two partial scores, one per half of the dimensions.

1. In every block, the best entries of each partial list are scored in full.
   The k-th best of those, over all blocks, is a safe cutoff for a query.
2. An entry whose partial scores are both below half the cutoff can't reach it,
   so only entries at or above half the cutoff in either list are collected.
3. Their scores are completed exactly, and the k best remain.

Queries and vectors meet in blocks of bounded size, so no task holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.llm.tables import stored
from ballotline.llm.vectors import best_columns, block_of, blocks, matrix, ranked_lists, renamed, usable

K = 20
SCALE = 64
QUERY_BLOCK, VECTOR_BLOCK = 8192, 8192
# Queries scored at once within a task.
STRIP = 256


def top_products(rows: DataFrame, is_query: Column, k: int = K, id_column: str = "vec_id",
                 vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows where ``is_query`` holds, against all other rows.

    Components become floor(scale * x); the score is their integer inner
    product.  Vectors that are NULL or hold NULL or non-finite components take
    no part.  Fewer than k other rows give fewer ranks.
    """
    ready = stored(usable(rows, id_column, vector_column), "search-vectors")
    n, width, n_queries, largest = ready.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.when(is_query, 1)),
        F.max(F.array_max(F.transform("vector", F.abs)))).first()
    # Sums below 2**53 are exact in float64, which is much faster; larger ones are summed as 64-bit integers.
    kind = np.float64 if width * (scale * (largest or 0.0) + 1) ** 2 < 2 ** 52 else np.int64
    by_query, by_vector = blocks(n_queries, QUERY_BLOCK), blocks(n, VECTOR_BLOCK)
    queries = (ready.filter(is_query).withColumn("query_block", block_of("vec_id", by_query))
               .withColumn("vector_block", F.explode(F.sequence(F.lit(0), F.lit(by_vector - 1)))))
    vectors = (ready.withColumn("vector_block", block_of("vec_id", by_vector))
               .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(by_query - 1)))))

    def meet(queries: DataFrame, use_cutoff: bool) -> DataFrame:
        def score(left: pa.Table, right: pa.Table) -> pa.Table:
            right = right.sort_by("vec_id")
            ids, q_ids = right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
            x = np.floor(scale * matrix(right["vector"], width)).astype(kind)
            q = np.floor(scale * matrix(left["vector"], width)).astype(kind)
            cutoffs = left["cutoff"].to_numpy().astype(np.float64) if use_cutoff else None
            half, found = width // 2, []
            for at in range(0, len(q) if len(x) else 0, STRIP):
                strip = slice(at, at + STRIP)
                parts = [q[strip, :half] @ x[:, :half].T, q[strip, half:] @ x[:, half:].T]
                own = ids == q_ids[strip, None]
                if use_cutoff:
                    needed = ((parts[0] * 2 >= cutoffs[strip, None]) | (parts[1] * 2 >= cutoffs[strip, None])) & ~own
                    row, column = np.nonzero(needed)
                    total = parts[0][row, column] + parts[1][row, column]
                    reaches = total >= cutoffs[strip][row]
                    row, column, total = row[reaches], column[reaches], total[reaches]
                    order = np.lexsort((column, -total, row))
                    row, column, total = row[order], column[order], total[order]
                    place = np.arange(len(row)) - np.searchsorted(row, row)
                    row, column, total = row[place < k], column[place < k], total[place < k]
                else:
                    lists = [best_columns(np.where(own, -2.0 ** 60, part), k, 1.0) for part in parts]
                    column = np.concatenate(lists, axis=1)
                    row = np.repeat(np.arange(len(column)), column.shape[1])
                    pairs = np.unique(row * len(ids) + column.ravel())
                    row, column = pairs // len(ids), pairs % len(ids)
                    kept = ~own[row, column]
                    row, column = row[kept], column[kept]
                    total = parts[0][row, column] + parts[1][row, column]
                found.append((q_ids[strip][row], ids[column], total.astype(np.int64)))
            columns = [np.concatenate(column) for column in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
            return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

        keys = ("query_block", "vector_block")
        return queries.groupBy(*keys).cogroup(renamed(vectors).groupBy(*keys)).applyInArrow(
            score, "query_id bigint, vec_id bigint, score bigint")

    first = meet(queries, use_cutoff=False)
    cutoff = first.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, k).alias("best")).select(
        F.col("query_id").alias("vec_id"),
        # With fewer than k entries so far, nothing may be left out.
        F.when(F.size("best") == k, F.element_at("best", -1)).otherwise(F.lit(-2 ** 62)).alias("cutoff"))
    with_cutoff = queries.join(stored(cutoff, "search-cutoffs"), "vec_id")
    return ranked_lists(meet(with_cutoff, use_cutoff=True), k, "bigint")
