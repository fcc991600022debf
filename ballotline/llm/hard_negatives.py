"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are integer inner products, computed without multiplications by the
method of the Four Russians:

* an anchor's components are taken in groups of eight, and the sums of all 256
  subsets of a group are tabled;
* the other rows are stored as bit planes, one byte per group and plane, so a
  byte says which of the eight components have that bit;
* looking the bytes up and adding the planes, each shifted one bit further,
  gives the full exact score.

A first pass finds each anchor's positives, a second one the negatives in the
score band below each positive.  Anchors and rows meet in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.llm.tables import stored
from ballotline.llm.vectors import block_of, blocks, matrix, renamed

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# Percent of a positive's score that a negative must reach, and may reach at most.
BAND = (30, 90)
ANCHOR_BLOCK, ROW_BLOCK = 512, 8192
# Rows scored at once within a task.
STRIP = 2048


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, subset, anchor]``: the sum of the anchor's components that the subset's bits name."""
    count, width = anchors.shape
    grouped = anchors.T.reshape(width // 8, 8, count)
    table = np.zeros((width // 8, 256, count), anchors.dtype)
    for bit in range(8):
        np.add(table[:, :1 << bit], grouped[:, bit, None], out=table[:, 1 << bit:2 << bit])
    return table


def bit_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """``[row, plane, group]`` bytes of integers in two's complement, the sign's plane first."""
    count, width = vectors.shape
    bits = [(vectors >> plane & 1).astype(np.uint8).reshape(count, width // 8, 8) for plane in reversed(range(planes))]
    return np.stack([np.packbits(plane, axis=2, bitorder="little")[:, :, 0] for plane in bits], axis=1)


def products(table: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[row, anchor]``: inner products of the rows' bit planes with the tabled anchors."""
    total = np.zeros((len(planes), table.shape[2]), table.dtype)
    for plane in range(planes.shape[1]):
        total <<= 1
        for group in range(planes.shape[2]):
            looked_up = table[group].take(planes[:, plane, group], axis=0)
            # The first plane holds the signs: its bits count negatively.
            np.subtract(total, looked_up, out=total) if plane == 0 else np.add(total, looked_up, out=total)
    return total


def _packed(rows: DataFrame, scale: int, width: int, planes: int) -> DataFrame:
    """The rows with their vectors as bit planes, which are far smaller."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(scale * matrix(batch["vector"], width)).astype(np.int64)
            data = [row.tobytes() for row in bit_planes(vectors, planes)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(data, pa.binary())],
                                             names=["vec_id", "label", "planes"])

    return rows.mapInArrow(pack, "vec_id long, label long, planes binary")


def _labelled(rows: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                         vector.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    return usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for ``rows`` (vec_id, label, embedding).

    Components become floor(scale * x); a score is the integer inner product
    with the anchor, in 64 bits.  Higher scores come first, equal ones by
    vec_id.  An anchor's positives are its first rows of the same label; for
    each, the first rows of other labels are listed whose score lies within
    ``band`` percent of the positive's.

    Rows without an id, label or vector, or with a NULL or non-finite component,
    take no part.  Rows that repeat an id count as one, the smallest of them.
    Shorter vectors end in zeros.  Anchors without positives, and positives
    without rows in their band, give no rows.
    """
    ready = stored(_labelled(rows), "labelled-vectors")
    n, size, n_anchors, largest = ready.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count(F.when(is_anchor, 1)),
        F.max(F.array_max(F.transform("vector", F.abs)))).first()
    width = max(8, -(-size // 8) * 8)
    bound = int(scale * (largest or 0.0)) + 1
    planes = bound.bit_length() + 1
    # Every partial sum stays below this, so most tables fit 32-bit sums.
    kind = np.int32 if width * bound << planes < 2 ** 31 else np.int64
    row_blocks, anchor_blocks = blocks(n, ROW_BLOCK), blocks(n_anchors, ANCHOR_BLOCK)
    packed = stored(_packed(ready, scale, width, planes), "bit-planes")
    others = (packed.withColumn("row_block", block_of("vec_id", row_blocks))
              .withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)))))

    def meet(anchors: DataFrame, listed: Callable, schema: str) -> DataFrame:
        """``listed(anchors, i, ids, scores, same_label)`` for every anchor and block; ids ascend."""

        def search(left: pa.Table, right: pa.Table) -> pa.Table:
            right = right.sort_by("vec_id")
            ids, labels = right["vec_id"].to_numpy(), right["label"].to_numpy()
            data = np.frombuffer(b"".join(right["planes"].to_pylist()), np.uint8).reshape(len(ids), planes, width // 8)
            table = subset_sums(np.floor(scale * matrix(left["vector"], width)).astype(kind))
            scores = np.concatenate([products(table, data[at:at + STRIP]) for at in range(0, len(ids), STRIP)]
                                    or [np.zeros((0, len(left)), kind)]).T.astype(np.int64)
            own = left["label"].to_numpy()
            found = [row for i in range(len(left)) for row in listed(left, i, ids, scores[i], labels == own[i])]
            return pa.table(dict(zip(names, zip(*found))) if found else {name: [] for name in names},
                            schema=pa.schema([(name, pa.int64()) for name in names]))

        names = [column.split()[0] for column in schema.split(", ")]
        keys = ("anchor_block", "row_block")
        dealt = (anchors.withColumn("anchor_block", block_of("vec_id", anchor_blocks))
                 .withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))))
        return dealt.groupBy(*keys).cogroup(renamed(others).groupBy(*keys)).applyInArrow(search, schema)

    def same_label(left: pa.Table, i: int, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> list[tuple]:
        anchor = left["vec_id"][i].as_py()
        at = np.flatnonzero(same & (ids != anchor))
        best = at[np.argsort(-scores[at], kind="stable")[:positives]]
        return [(anchor, *pair) for pair in zip(ids[best].tolist(), scores[best].tolist())]

    def in_band(left: pa.Table, i: int, ids: np.ndarray, scores: np.ndarray, same: np.ndarray) -> list[tuple]:
        at = np.flatnonzero(~same)
        at = at[np.argsort(-scores[at], kind="stable")]
        falling, out = -100 * scores[at], []
        for positive in left["positives"][i].as_py():
            score = -positive["cost"]
            first, last = np.searchsorted(falling, -band[1] * score), np.searchsorted(falling, -band[0] * score, "right")
            chosen = at[first:min(last, first + negatives)]
            out += [(left["vec_id"][i].as_py(), positive["vec_id"], score, *pair)
                    for pair in zip(ids[chosen].tolist(), scores[chosen].tolist())]
        return out

    def best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        entry = F.struct((-F.col("score")).alias("cost"), "vec_id")
        return found.groupBy(*keys).agg(F.slice(F.sort_array(F.collect_list(entry)), 1, count).alias("best"))

    anchors = ready.filter(is_anchor)
    found = meet(anchors, same_label, "anchor_id bigint, vec_id bigint, score bigint")
    with_positives = stored(best(found, ["anchor_id"], positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("best").alias("positives")), "positives")
    found = meet(anchors.join(with_positives, "vec_id"), in_band,
                 "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint")
    listed = best(found, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "*", F.posexplode("best").alias("place", "entry"))
    return listed.select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"),
                         F.col("entry.vec_id").alias("negative_id"), "positive_score",
                         (-F.col("entry.cost")).alias("negative_score"))
