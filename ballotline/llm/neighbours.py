"""Approximate nearest neighbours from balanced posting lists.

* Centroids come from splitting a bounded sample in two, the largest part first,
  so lists are of similar size.
* Every vector joins the list of its nearest centroid; one near a boundary also
  joins the other lists that are almost as near.
* A query searches the centroids on a graph that links each to those around it.
  It reads the lists whose centroid is at most a given ratio farther than its
  nearest one: few where the data are clustered, more where they aren't.
* That ratio depends on the data and on the number of lists, so it is measured:
  some queries are compared with all vectors, and the ratio is the smallest that
  reaches the wanted share of their true neighbours.

Only centroids and their links are broadcast, at most ``MAX_LISTS`` centroids.
Neighbouring lists share a task, so a query is sent there once for all of them.
Lists that outgrow a task, such as that of a very common vector, are split into
parts, and so are the queries that read them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.llm.tables import stored
from ballotline.llm.vectors import best_columns, blocks, matrix, merged_lists, renamed, usable

K = 20
# Vectors per list, about; the most lists; and how many vectors per list the fit samples.
LIST_ROWS, MAX_LISTS, SAMPLE_PER_LIST = 2048, 4096, 128
# Lists that a vector may join, and how much farther than the nearest they may be.
MAX_COPIES, COPY_RATIO = 2, 1.03
# Share of the true neighbours to be found, and about how many queries are compared with all vectors to get there.
RECALL, RECALL_QUERIES = 0.99, 256
# Ratios count from this share of the data's norm if the nearest centroid is closer.
LEAST_DISTANCE = 0.01
# Centroids that each one is linked with at least, and how many of the nearest so far a search goes on from.
LINKS, SEARCH_WIDTH = 32, 64
# Vectors and queries that meet in one task, about.
PART_ROWS, QUERY_ROWS = 65_536, 8192
STRIP, SEARCH_STRIP = 512, 64
NOTHING_FOUND = pa.schema([("query_id", pa.int64()), ("entries", pa.list_(pa.struct(
    [("cost", pa.float64()), ("vec_id", pa.int64())])))]).empty_table()


@dataclass(frozen=True)
class Lists:
    """Centroids, the norm all data are lifted to, and the graph: centroid i is linked with ``links[ends[i]:ends[i + 1]]``."""

    centroids: np.ndarray
    norm: float
    links: np.ndarray
    ends: np.ndarray


def linked(centroids: np.ndarray, norm: float, degree: int = LINKS) -> Lists:
    """The centroids with a graph that links each with its nearest ones, in both directions."""
    count, pairs = len(centroids), [np.zeros(0, np.int64)]
    squares = (centroids ** 2).sum(axis=1)
    for at in range(0, count if count > 1 else 0, STRIP):
        distance = squares - 2 * centroids[at:at + STRIP] @ centroids.T
        one = np.arange(at, at + len(distance))
        distance[one - at, one] = np.inf
        near = np.argpartition(distance, min(degree, count - 1) - 1, axis=1)[:, :min(degree, count - 1)]
        pairs += [(one[:, None] * count + near).ravel(), (near * count + one[:, None]).ravel()]
    source, target = np.divmod(np.unique(np.concatenate(pairs)), count)
    return Lists(centroids, norm, target, np.searchsorted(source, np.arange(count + 1)))


def lifted(x: np.ndarray, norm: float, query: bool = False) -> np.ndarray:
    """Vectors with one more component, so that the nearest have the largest inner product.

    All data get the length ``norm``; queries are scaled to it and get a 0.
    """
    lengths = np.sqrt((x * x).sum(axis=1))
    if query:
        return np.column_stack([x * (norm / np.maximum(lengths, 1e-300))[:, None], np.zeros(len(x))])
    return np.column_stack([x, np.sqrt(np.maximum(norm * norm - lengths ** 2, 0))])


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` parts, or fewer if the sample has fewer distinct vectors; parts split last are neighbours."""
    rng = np.random.default_rng(0)
    parts = [(-len(sample), "", sample)]
    done = []
    while parts and len(parts) + len(done) < count:
        _, path, part = heapq.heappop(parts)
        ends = part[rng.choice(len(part), 2, replace=False)] if len(part) > 1 else part[[0, 0]]
        for _ in range(8):
            side = part @ (ends[1] - ends[0])
            upper = side > np.median(side)
            if not upper.any() or upper.all():
                break
            ends = np.stack([part[~upper].mean(axis=0), part[upper].mean(axis=0)])
        else:
            for turn, half in (("0", part[~upper]), ("1", part[upper])):
                heapq.heappush(parts, (-len(half), path + turn, half))
            continue
        done.append((0, path, part))  # all alike: it can't be split
    return np.stack([part.mean(axis=0) for _, _, part in sorted(done + parts, key=lambda entry: entry[1])])


def relative_distances(lists: Lists, x: np.ndarray) -> np.ndarray:
    """Distances of lifted vectors to all centroids, as multiples of each one's smallest."""
    squares = (x ** 2).sum(axis=1)[:, None] + (lists.centroids ** 2).sum(axis=1) - 2 * x @ lists.centroids.T
    distance = np.sqrt(np.maximum(squares, 0))
    return distance / np.maximum(distance.min(axis=1, keepdims=True), LEAST_DISTANCE * lists.norm)


def lists_to_read(lists: Lists, x: np.ndarray, ratio: float) -> np.ndarray:
    """For each lifted query, which lists have a centroid at most ``ratio`` times as far as its nearest.

    The search starts from some centroids spread over all of them.  It goes on
    from each that is within the ratio or among the nearest ``SEARCH_WIDTH`` so
    far, to those linked with it, until none of these is left.
    """
    count = len(lists.centroids)
    width, degree = min(SEARCH_WIDTH, count), np.diff(lists.ends)
    distance = np.full((len(x), count), np.inf)
    left = np.ones(distance.shape, bool)
    reached = np.zeros(distance.shape, bool)
    reached[:, ::max(1, count // SEARCH_WIDTH)] = True
    while reached.any():
        row, column = np.nonzero(reached)
        distance[row, column] = np.sqrt(((x[row] - lists.centroids[column]) ** 2).sum(axis=1))
        limit = ratio * np.maximum(distance.min(axis=1), LEAST_DISTANCE * lists.norm)
        wide = np.maximum(limit, np.partition(distance, width - 1, axis=1)[:, width - 1])
        row, column = np.nonzero(left & np.isfinite(distance) & (distance <= wide[:, None]))
        left[row, column] = False
        links = degree[column]
        place = np.arange(links.sum()) + np.repeat(lists.ends[column] - np.cumsum(links) + links, links)
        reached[:] = False
        reached[np.repeat(row, links), lists.links[place]] = True
        reached &= np.isinf(distance)
    return distance <= limit[:, None]


def lists_to_join(lists: Lists, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and the lists they join: the nearest, and up to ``MAX_COPIES`` in all that are almost as near."""
    ratios = relative_distances(lists, x)
    copies = min(MAX_COPIES, ratios.shape[1])
    near = np.argpartition(ratios, copies - 1, axis=1)[:, :copies]
    row, place = np.nonzero(np.take_along_axis(ratios, near, axis=1) <= COPY_RATIO)
    return row, near[row, place]


def fit_lists(ready: DataFrame, rows: int, width: int, norm: float, list_rows: int = LIST_ROWS) -> Lists:
    """Centroids from at most ``MAX_LISTS * SAMPLE_PER_LIST`` vectors, chosen by a hash of their id."""
    count = min(MAX_LISTS, blocks(rows, list_rows))
    wanted = count * SAMPLE_PER_LIST
    share = F.lit(min(1.0, 1.2 * wanted / rows))
    chosen = ready.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).limit(wanted)
    sample = matrix(chosen.select("vector").toArrow()["vector"], width)
    if not len(sample):
        sample = matrix(ready.select("vector").limit(1).toArrow()["vector"], width)
    return linked(balanced_centroids(lifted(sample, norm), count), norm)


def fit_read_ratio(postings: DataFrame, queries: DataFrame, lists: Lists, width: int, k: int, recall: float) -> float:
    """The smallest read ratio that finds a share ``recall`` of the queries' k nearest vectors.

    Each query is compared with all of ``postings``.  A neighbour is found if one of its lists is read.
    """
    sample = queries.toArrow()
    q, q_ids = matrix(sample["vector"], width), sample["vec_id"].to_numpy()
    ratios = relative_distances(lists, lifted(q, lists.norm, query=True))
    shared = postings.sparkSession.sparkContext.broadcast((q, q_ids, ratios))
    held = k * MAX_COPIES  # a vector can be there once per list

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, q_ids, ratios = shared.value
        cost, ids, needs = np.empty((len(q), 0)), np.empty((len(q), 0), np.int64), np.empty((len(q), 0))
        for batch in batches:
            new_ids = np.broadcast_to(batch.column("vec_id").to_numpy(), (len(q), batch.num_rows))
            new_cost = -q @ matrix(batch.column("vector"), width).T
            new_cost[new_ids == q_ids[:, None]] = np.inf
            cost, ids = np.concatenate([cost, new_cost], axis=1), np.concatenate([ids, new_ids], axis=1)
            needs = np.concatenate([needs, ratios[:, batch.column("list").to_numpy()]], axis=1)
            if cost.shape[1] > held:
                kept = np.argpartition(cost, held - 1, axis=1)[:, :held]
                cost, ids, needs = (np.take_along_axis(each, kept, axis=1) for each in (cost, ids, needs))
        query, column = np.nonzero(np.isfinite(cost))
        yield pa.RecordBatch.from_arrays([pa.array(q_ids[query]), pa.array(ids[query, column]),
                                          pa.array(cost[query, column]), pa.array(needs[query, column])],
                                         names=["query_id", "vec_id", "cost", "needs"])

    found = postings.mapInArrow(best, "query_id bigint, vec_id bigint, cost double, needs double")
    once = found.groupBy("query_id", "vec_id").agg(F.min("cost").alias("cost"), F.min("needs").alias("needs"))
    true = once.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("cost", "vec_id", "needs"))), 1, k).alias("best"))
    needs = true.select(F.explode("best.needs").alias("needs")).toArrow()["needs"].to_numpy()
    # The last digits may be rounded differently when the lists are read.
    return max(1.0, float(np.quantile(needs, recall, method="higher"))) * (1 + 1e-9) if len(needs) else 1.0


MEETING = ("block", "part", "query_block")


def blocks_of_lists(postings: DataFrame, count: int, part_rows: int = PART_ROWS) -> np.ndarray:
    """The block of each list: neighbouring lists of about ``part_rows`` vectors, or fewer if tasks would be idle."""
    sizes = np.zeros(count, np.int64)
    for row in postings.groupBy("list").count().toLocalIterator():  # at most MAX_LISTS
        sizes[row["list"]] = row["count"]
    tasks = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return np.maximum(np.cumsum(sizes) - 1, 0) // max(1, min(part_rows, blocks(int(sizes.sum()), tasks)))


def meetings(postings: DataFrame, queries: DataFrame, part_rows: int = PART_ROWS,
             query_rows: int = QUERY_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both tables with the keys ``MEETING``, under which each query meets each vector of its blocks once.

    A block's vectors and its queries are dealt by hashes of their ids into as many parts as their numbers need.
    """
    def dealt(rows: DataFrame, size: int, name: str) -> DataFrame:
        return rows.groupBy("block").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # One row per block, of which there are no more than lists; those that no query reads are left out.
    counts = F.broadcast(dealt(postings, part_rows, "parts").join(dealt(queries, query_rows, "query_blocks"), "block"))
    part, block = (F.pmod(F.xxhash64("vec_id"), count).cast("int") for count in ("parts", "query_blocks"))
    held = (postings.join(counts, "block").withColumn("part", part)
            .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))))
    asked = (queries.join(counts, "block").withColumn("query_block", block)
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return held, asked


def best_of_lists(q: np.ndarray, q_ids: np.ndarray, reads: np.ndarray, x: np.ndarray, ids: np.ndarray,
                  ends: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Costs and ids of each query's k best vectors in the lists it reads, in order; other entries cost infinitely much.

    List i has the rows ``ends[i]:ends[i + 1]`` of ``x``, by ascending id; ``reads`` has a column for each.  A vector may
    be there once per list.
    """
    costs, found = [np.full((len(q), 1), np.inf)], [np.zeros((len(q), 1), np.int64)]
    for i in range(len(ends) - 1):
        row, own = np.flatnonzero(reads[:, i]), slice(ends[i], ends[i + 1])
        if not len(row):
            continue
        scores = q[row] @ x[own].T
        resolution = 1e-10 * max(1e-200, float(np.abs(scores).max()))
        scores[ids[own] == q_ids[row, None]] = scores.min() - 2 * resolution
        # A few more than k, as these products may be rounded differently from the final ones.
        column = ends[i] + best_columns(scores, k + 5, resolution)
        cost, best = np.full((len(q), column.shape[1]), np.inf), np.zeros((len(q), column.shape[1]), np.int64)
        cost[row] = -np.stack([(q[row] * x[place]).sum(axis=1) for place in column.T], axis=1)
        best[row] = ids[column]
        cost[best == q_ids[:, None]] = np.inf
        costs.append(cost)
        found.append(best)
    cost, best = np.concatenate(costs, axis=1), np.concatenate(found, axis=1)
    order = np.lexsort((best, cost), axis=1)[:, :k * MAX_COPIES]
    cost, best = np.take_along_axis(cost, order, axis=1), np.take_along_axis(best, order, axis=1)
    cost[:, 1:][best[:, 1:] == best[:, :-1]] = np.inf
    cost[np.isfinite(cost).cumsum(axis=1) > k] = np.inf
    return cost, best


def nearest(rows: DataFrame, is_query: Column, k: int = K, id_column: str = "vec_id",
            vector_column: str = "embedding", recall: float = RECALL, list_rows: int = LIST_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest found of all other rows, by inner product.

    Scores are exact, on the original vectors.  Vectors that are NULL, zero or
    hold NULL or non-finite components take no part.  Ties go to the smaller id.
    """
    spark = rows.sparkSession
    nonzero = F.exists("vector", lambda x: x != 0)
    ready = stored(usable(rows, id_column, vector_column).filter(nonzero), "neighbour-vectors")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, width, longest, n_queries = ready.agg(
        F.count("*"), F.max(F.size("vector")), F.max(square), F.count(F.when(is_query, 1))).first()
    if not n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    lists = spark.sparkContext.broadcast(fit_lists(ready, n, width, float(np.sqrt(longest)), list_rows))


    def join_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = lists.value
        for batch in batches:
            for at in range(0, batch.num_rows, STRIP):
                part = batch.slice(at, STRIP)
                row, column = lists_to_join(index, lifted(matrix(part.column("vector"), width), index.norm))
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column.astype(np.int32)), taken.column("vec_id"), taken.column("vector")],
                    names=["list", "vec_id", "vector"])

    postings = stored(ready.mapInArrow(join_lists, "list int, vec_id bigint, vector array<double>"), "posting-lists")
    share = min(1.0, RECALL_QUERIES / max(1, n_queries))
    tried = ready.filter(is_query).filter(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 30)) < share * (1 << 30))
    read_ratio = fit_read_ratio(postings, tried, lists.value, width, k, recall)
    block_of_list = blocks_of_lists(postings, len(lists.value.centroids))

    def choose_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = lists.value
        for batch in batches:
            for at in range(0, batch.num_rows, SEARCH_STRIP):
                part = batch.slice(at, SEARCH_STRIP)
                x = lifted(matrix(part.column("vector"), width), index.norm, query=True)
                row, column = np.nonzero(lists_to_read(index, x, read_ratio))
                block = block_of_list[column]
                begins = np.flatnonzero(np.concatenate([[True], (np.diff(row) != 0) | (np.diff(block) != 0)]))
                taken = part.take(pa.array(row[begins]))
                reads = pa.ListArray.from_arrays(pa.array(np.append(begins, len(row)).astype(np.int32)),
                                                 pa.array(column.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block[begins].astype(np.int32)), reads, taken.column("vec_id"), taken.column("vector")],
                    names=["block", "lists", "vec_id", "vector"])

    queries = stored(ready.filter(is_query).mapInArrow(
        choose_lists, "block int, lists array<int>, vec_id bigint, vector array<double>"), "list-queries")
    block = F.element_at(F.lit(block_of_list.tolist()), F.col("list") + 1).cast("int")
    held, asked = meetings(postings.withColumn("block", block), queries)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        ids, q_ids = right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
        x, q = matrix(right["vector"], width), matrix(left["vector"], width)
        names, begins = np.unique(right["list"].to_numpy(), return_index=True)
        ends, chosen, found = np.append(begins, len(ids)), left["lists"].combine_chunks(), [NOTHING_FOUND]
        for at in range(0, len(q) if len(x) else 0, STRIP):
            strip = slice(at, at + STRIP)
            own = chosen.slice(at, STRIP)
            reads = np.zeros((len(own), int(block_of_list.size)), bool)
            reads[np.repeat(np.arange(len(own)), own.value_lengths().to_numpy()), own.flatten().to_numpy()] = True
            cost, best = best_of_lists(q[strip], q_ids[strip], reads[:, names], x, ids, ends, k)
            other = np.isfinite(cost)
            sizes = np.concatenate([[0], np.cumsum(other.sum(axis=1))]).astype(np.int32)
            entries = pa.StructArray.from_arrays([pa.array(cost[other]), pa.array(best[other])], ["cost", "vec_id"])
            found.append(pa.table({"query_id": q_ids[strip], "entries": pa.ListArray.from_arrays(pa.array(sizes), entries)}))
        return pa.concat_tables(found)

    found = asked.groupBy(*MEETING).cogroup(renamed(held).groupBy(*MEETING)).applyInArrow(
        search, "query_id bigint, entries array<struct<cost:double,vec_id:bigint>>")
    return merged_lists(found, k, "double")
