"""Ranked lexical search for many items at once, sharing the work they have in common.

Items are short texts; each wants the documents that hold its terms, the rare
ones counting most.  Many items share terms, so their scores share partial sums:

1. Each item's terms are listed from the most to the least common.  Neighbours
   that stand together in several lists are joined into one node, again and
   again, so sets of terms that items share become single nodes.  The lists
   shrink to one node per item, and all nodes form a graph of additions.
2. One pass over the documents keeps only their counts of the items' terms.
3. Per document every node's partial score is added up once, whatever the
   number of items that use it.  Tasks keep the best documents per item, so
   few rows are shuffled.

The graph goes to every task, so items are answered in groups of bounded text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotline.llm.tables import small_batches, stored

K = 20
# Characters of item text answered in one pass; bounds the graph that tasks hold.
GROUP_CHARS = 500_000
# Partial scores held at once within a task.
CELLS = 4_000_000
# Tasks' lists are merged in so many parts before the last merge.
MERGE_PARTS = 64

# ASCII letters in lower case, digits and every byte beyond ASCII belong to terms; all else separates them.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The text's terms in order, ASCII letters in lower case; NULL has none."""
    return (text or b"").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class SharedSums:
    """Node i < len(terms) is the score of a term; later nodes add up two earlier ones, level by level."""

    terms: dict[bytes, int]
    levels: list[tuple[np.ndarray, np.ndarray]]
    roots: np.ndarray  # each item's node

    @property
    def nodes(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.levels)

    def totals(self, term_scores: np.ndarray) -> np.ndarray:
        """Each item's score per document, from a (nodes, documents) array whose first rows hold the terms' scores."""
        at = len(self.terms)
        for left, right in self.levels:
            np.add(term_scores[left], term_scores[right], out=term_scores[at:at + len(left)])
            at += len(left)
        return term_scores[self.roots]


def shared_sums(items: list[list[bytes]]) -> SharedSums:
    """The graph for ``items``, each a list of at least one term; repeated terms count as often."""
    spread = Counter(term for item in items for term in set(item))
    terms = {term: node for node, term in enumerate(sorted(spread, key=lambda term: (-spread[term], term)))}
    lists = [sorted(terms[term] for term in item) for item in items]
    levels, next_node = [], len(terms)
    while any(len(nodes) > 1 for nodes in lists):
        uses = Counter(pair for nodes in lists for pair in set(zip(nodes, nodes[1:])))
        # Pairs that only one item has are joined last: they would tear shared ones apart.
        least = 2 if max(uses.values()) > 1 else 1
        joined: dict[tuple[int, int], int] = {}
        lists = [_join_pairs(nodes, uses, least, joined, next_node) for nodes in lists]
        pairs = np.array(list(joined), dtype=np.int64)
        levels.append((pairs[:, 0], pairs[:, 1]))
        next_node += len(joined)
    return SharedSums(terms, levels, np.array([nodes[0] for nodes in lists], dtype=np.int64))


def _join_pairs(nodes: list[int], uses: Counter, least: int, joined: dict, next_node: int) -> list[int]:
    """``nodes`` with pairs used by ``least`` items replaced by one node, unless the pair after is used more."""
    out, at = [], 0
    while at < len(nodes):
        pair = tuple(nodes[at:at + 2])
        if len(pair) == 2 and uses[pair] >= max(least, uses[tuple(nodes[at + 1:at + 3])]):
            out.append(joined.setdefault(pair, next_node + len(joined)))
            at += 2
        else:
            out.append(nodes[at])
            at += 1
    return out


def _term_counts(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id, length, terms, counts``: every document's number of terms, and how often it holds the given ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in batch["text"]:
                words = terms_of(text.as_py())
                held = Counter(filter(None.__ne__, map(terms.get, words)))
                lengths.append(len(words))
                found.append(list(held))
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "length", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def _best(columns: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The k best per item of (item, score, unnamed, doc_id) columns: highest score first, then smallest id."""
    item, score, unnamed, doc_id = columns
    order = np.lexsort((doc_id, unnamed, -score, item))
    ranked = item[order]
    order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
    return [column[order] for column in columns]


def _search_group(docs: DataFrame, items: list[T.Row], item_type: T.DataType, k: int) -> DataFrame:
    """The k best documents of each of ``items`` (item_id, text), all of which have terms."""
    graph = shared_sums([terms_of(item["text"]) for item in items])
    counted = stored(_term_counts(docs, graph.terms), "term-counts")
    n_docs, all_terms = counted.agg(F.count(F.when(F.col("length") > 0, 1)), F.sum("length")).first()
    held_by = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([int(np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by.get(term, 0) + 1))))
                        for term in range(len(graph.terms))], dtype=np.int64)
    ids = [item["item_id"] for item in items]
    strip = max(1, CELLS // graph.nodes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 4
        floors = np.ones(len(ids), np.int64)  # what a document has to reach to enter an item's list
        for batch in batches:
            for at in range(0, batch.num_rows, strip):
                part = batch.slice(at, strip)
                length = part["length"].to_numpy()
                term = part["terms"].flatten().to_numpy()
                tf = part["counts"].flatten().to_numpy()
                doc = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                norm = 100 - 25 + 25 * length * n_docs // max(all_terms, 1)
                sums = np.zeros((graph.nodes, len(part)), np.int64)
                sums[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[doc]))
                totals = graph.totals(sums)
                item, column = np.nonzero(totals >= floors[:, None])
                unnamed = part["doc_id"].is_null().to_numpy(zero_copy_only=False).astype(np.int64)
                doc_id = part["doc_id"].fill_null(0).to_numpy()
                found = (item, totals[item, column], unnamed[column], doc_id[column])
                best = _best([np.concatenate(pair) for pair in zip(best, found)], k)
                held = np.bincount(best[0], minlength=len(ids))
                lowest = np.minimum.reduceat(best[1], np.searchsorted(best[0], np.flatnonzero(held))) if held.any() else 0
                floors[held > 0] = lowest
                floors[held < k] = 1
        item, total, unnamed, doc_id = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(item.astype(np.int32)), pa.array(doc_id, mask=unnamed.astype(bool)), pa.array(total)],
            names=["item", "doc_id", "score"])

    found = counted.mapInArrow(score, "item int, doc_id long, score long")
    entry = F.struct((-F.col("score")).alias("cost"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    parts = found.withColumn("part", F.spark_partition_id() % MERGE_PARTS).groupBy("item", "part").agg(
        F.slice(F.sort_array(F.collect_list(entry)), 1, k).alias("entries"))
    merged = parts.groupBy("item").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("entries"))), 1, k).alias("entries"))
    listed = merged.select("item", F.posexplode("entries").alias("place", "entry"))
    names = docs.sparkSession.createDataFrame(
        list(enumerate(ids)), T.StructType([T.StructField("item", T.IntegerType()), T.StructField("item_id", item_type)]))
    return listed.join(F.broadcast(names), "item").select(
        "item_id", (F.col("place") + 1).cast("int").alias("rank"), "entry.doc_id", (-F.col("entry.cost")).alias("score"))


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = K, group_chars: int = GROUP_CHARS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k documents (doc_id, text) that score highest for each item (item_id, text).

    A term's weight is floor(1000 * ln((2N + 2) / (2df + 1))) with N documents
    that have terms and df that hold this one.  It is multiplied by a count that
    saturates with repeats and is lower in long documents, in whole numbers.
    Scores add up over the item's terms, repeats included; 0 isn't listed, and
    equal scores rank by doc_id, NULL last.

    NULL and empty texts have no terms: such documents are never found, such
    items get no rows.  Repeated documents each count.  Items that repeat both
    id and text count once; other texts under the same id get lists of their own.
    """
    spark = docs.sparkSession
    small_batches(spark)
    item_type = items.schema["item_id"].dataType
    asked = items.select("item_id", F.col("text").cast("binary").alias("text")).filter(
        F.col("text").isNotNull()).distinct()
    chars = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = max(1, -(-chars // group_chars))
    found = []
    for group in range(groups):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        rows = [row for row in rows if terms_of(row["text"])]
        if rows:
            found.append(_search_group(docs, rows, item_type, k))
    if not found:
        return spark.createDataFrame([], T.StructType([
            T.StructField("item_id", item_type), T.StructField("rank", T.IntegerType()),
            T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    return reduce(DataFrame.unionByName, found)
