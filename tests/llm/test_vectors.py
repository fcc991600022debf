"""Vector searches against brute force, with NULL, zero, broken, short and repeated vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from ballotline.llm import exact_search, neighbours

SCHEMA = "vec_id long, embedding array<float>, list int, rank string"
def _is_query():
    return F.col("vec_id") % 20 == 0


def _rows(count: int) -> list[tuple]:
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    x = centres[rng.integers(0, 12, count)] + 0.4 * rng.normal(size=(count, 16))
    x[count // 2:count // 2 + count // 4] = x[0]  # a very common vector
    return [(i, [float(np.float32(v)) for v in row], 0, "x") for i, row in enumerate(x)]


ODD = [(100_000, None, 0, "x"), (100_020, [float("nan")] * 16, 0, "x"), (100_040, [0.0] * 16, 0, "x"),
       (100_060, [None] + [1.0] * 15, 0, "x"), (100_080, [1.0, 2.0], 0, "x"), (None, [1.0] * 16, 0, "x")]


def _brute(rows, scale=None, nonzero=False, k=20):
    usable = [(i, v) for i, v, *_ in rows if i is not None and v is not None
              and all(x is not None and np.isfinite(x) for x in v) and (not nonzero or any(v))]
    ids = np.array([i for i, _ in usable])
    x = np.array([v + [0.0] * (16 - len(v)) for _, v in usable])
    x = np.floor(scale * x) if scale else x
    out = {}
    for q in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[q]
        order = [j for j in np.lexsort((ids, -np.round(scores, 9))) if j != q][:k]
        out[int(ids[q])] = [(int(ids[j]), scores[j]) for j in order]
    return out


def _found(df):
    out = {}
    for row in df.orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(out[row.query_id])
    return out


def test_exact_search(spark):
    rows = _rows(900) + ODD
    df = spark.createDataFrame(rows, SCHEMA)
    assert _found(exact_search.top_products(df, _is_query())) == _brute(rows, scale=64)
    few = df.filter("vec_id < 5")
    assert len(_found(exact_search.top_products(few, _is_query()))[0]) == 4
    assert exact_search.top_products(df.limit(0), _is_query()).count() == 0


def test_huge_components_stay_exact(spark):
    rows = [(i, [1e7 + i, -1e7], 0, "x") for i in range(40)]
    found = _found(exact_search.top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>, list int, rank string"),
                                             _is_query()))
    exact = {j: int(64 * (1e7 + j)) * int(64 * 1e7) + int(64e7) ** 2 for j in range(1, 40)}
    assert found[0] == sorted(exact.items(), key=lambda item: (-item[1], item[0]))[:20]


def test_neighbours_recall_and_scores(spark):
    rows = _rows(4000) + ODD
    found = _found(neighbours.nearest(spark.createDataFrame(rows, SCHEMA), _is_query(), list_rows=128))
    wanted = _brute(rows, nonzero=True)
    assert found.keys() == wanted.keys()
    recall = np.mean([len({i for i, _ in found[q]} & {i for i, _ in best}) / len(best) for q, best in wanted.items()])
    assert recall >= 0.9
    vectors = {i: np.array((v or []) + [0.0] * (16 - len(v or []))) for i, v, *_ in rows if i is not None and (not v or None not in v)}
    for q, entries in found.items():
        assert np.allclose([score for _, score in entries], [vectors[q] @ vectors[i] for i, _ in entries])
        assert entries == sorted(entries, key=lambda entry: (-entry[1], entry[0]))
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), _is_query()).count() == 0


def test_recall_holds_for_evenly_spread_vectors_in_many_lists(spark):
    x = np.random.default_rng(8).normal(size=(6000, 16))
    rows = [(i, [float(np.float32(v)) for v in row / np.linalg.norm(row)], 0, "x") for i, row in enumerate(x)]
    df, wanted = spark.createDataFrame(rows, SCHEMA).repartition(4), _brute(rows)
    for list_rows in (1500, 60):
        found = _found(neighbours.nearest(df, _is_query(), list_rows=list_rows))
        hits = [len({i for i, _ in found[q]} & {i for i, _ in best}) / len(best) for q, best in wanted.items()]
        assert np.mean(hits) >= 0.97, list_rows


def test_vectors_join_their_nearest_of_many_lists():
    x = np.random.default_rng(9).normal(size=(16_000, 24))
    x = neighbours.lifted(x, float(np.linalg.norm(x, axis=1).max()))
    lists = neighbours.linked(neighbours.balanced_centroids(x, 1200), float(np.linalg.norm(x[0])))
    row, column = neighbours.lists_to_join(lists, x[:500])
    nearest = [int(np.argmin(((lists.centroids - vector) ** 2).sum(axis=1))) for vector in x[:500]]
    assert len(lists.centroids) == 1200 and set(enumerate(nearest)) <= set(zip(row.tolist(), column.tolist()))
    assert np.bincount(row).max() <= neighbours.MAX_COPIES


def test_the_graph_finds_the_lists_within_the_ratio():
    x = np.random.default_rng(10).normal(size=(16_000, 32))
    norm = float(np.linalg.norm(x, axis=1).max())
    lists = neighbours.linked(neighbours.balanced_centroids(neighbours.lifted(x, norm), 1200), norm)
    queries = neighbours.lifted(x[:256], norm, query=True)
    ratios = neighbours.relative_distances(lists, queries)
    for ratio in (1.0, 1.05, 1.2):
        read = neighbours.lists_to_read(lists, queries, ratio * (1 + 1e-9))
        wanted = ratios <= ratio * (1 + 1e-9)
        assert (read & wanted).sum() >= 0.98 * wanted.sum(), ratio
    one = neighbours.linked(lists.centroids[:1], norm)
    assert neighbours.lists_to_read(one, queries, 1.0).all()


def test_queries_of_a_common_block_are_dealt_over_tasks(spark):
    rows = spark.range(3000).selectExpr("if(id % 10 = 0, 1, 0) block", "id vec_id", "array(1D) vector")
    queries = rows.filter("vec_id % 3 = 0")
    held, asked = neighbours.meetings(rows, queries, part_rows=500, query_rows=100)
    for table, most in ((held, 1000), (asked, 200)):
        assert table.groupBy(*neighbours.MEETING).count().agg(F.max("count")).first()[0] <= most
    met = asked.select(*neighbours.MEETING, F.col("vec_id").alias("query_id")).join(held, [*neighbours.MEETING])
    wanted = queries.select("block", F.col("vec_id").alias("query_id")).join(rows, "block")
    assert met.count() == met.select("query_id", "vec_id").distinct().count() == wanted.count()
