"""Pack tokenized documents into as few fixed-length sequences as possible.

The method is minimum bin slack: for each sequence, a subset-sum programme over
the lengths still available, held as bits of one integer, finds the fullest
combination, which is then removed.  What is available is only a count per
length, at most ``capacity`` numbers, so the plan costs the driver the same for
any corpus; a combination is repeated for as long as its lengths last.

Tokenizing and placing run in tasks.  Pieces of a length are numbered in hashed
shards, so a very common length is split over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ballotline.llm.bpe import ByteBpe
from ballotline.llm.tables import small_batches, stored

CAPACITY = 1024
END_ID = 2
# Pieces numbered by one task, about; and the most shards, which bounds the counts that reach the driver.
SHARD_ROWS = 500_000
MAX_SHARDS = 2048


def cut(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, the first one possibly shorter."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, n_tokens, capacity)]


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
           keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document, ``end_id`` added to its ids.

    A NULL text counts as empty and gives one piece, the end id.  With
    ``keep_ids``, ``ids`` holds the piece's ids as little-endian 32-bit integers.
    """
    small_batches(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = [("doc_id", id_type), ("piece", "int"), ("start", "bigint"), ("length", "bigint"),
              ("ids_crc32", "bigint")] + [("ids", "binary")] * keep_ids

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokenizer)
        for batch in batches:
            source, rows = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*bpe.ids(text or ""), end_id], dtype="<u4")
                data = memoryview(ids.tobytes())
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = data[4 * start:4 * (start + length)]
                    source.append(i)
                    rows.append((piece, start, length, zlib.crc32(own)) + ((bytes(own),) if keep_ids else ()))
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(source)), *columns],
                                             names=[name for name, _ in fields])

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: (out for out in tokenize(batch for batch in batches if batch.num_rows)),
        ", ".join(f"{name} {kind}" for name, kind in fields))


def fullest(available: Mapping[int, int], room: int) -> list[tuple[int, int]]:
    """The combination of available lengths that fills ``room`` best, as (length, how many).

    Bit s of ``reachable`` says that some combination sums to s.  Longer lengths
    come first, so a sequence takes the pieces that are hardest to place.
    """
    reachable, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((length for length in available if length <= room), reverse=True):
        for _ in range(min(available[length], room // length)):
            more = (reachable | reachable << length) & mask
            if more == reachable:
                break
            steps.append((length, reachable))
            reachable = more
        if reachable >> room:
            break
    total, used = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:  # only reached with this piece
            used[length] = used.get(length, 0) + 1
            total -= length
    return sorted(used.items(), reverse=True)


def packing_plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset): pieces of a length from that rank on, one per sequence."""
    left = {length: count for length, count in counts.items() if count > 0}
    ranks, sequence, rows = dict.fromkeys(left, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        combination = dict(fullest({length: n for length, n in left.items() if n}, capacity - longest))
        left[longest] += 1
        combination[longest] = combination.get(longest, 0) + 1
        times = min(left[length] // n for length, n in combination.items())
        offset = 0
        for length, n in sorted(combination.items(), reverse=True):
            for _ in range(n):
                rows.append((length, ranks[length], sequence, offset))
                ranks[length] += times
                offset += length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def packed(cut_pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``cut_pieces`` with the ``sequence_id`` and ``offset`` of each piece; sequences are filled without gaps.

    Identical rows are separate pieces.  An empty table gives an empty result.
    """
    spark = cut_pieces.sparkSession
    rows = stored(cut_pieces, "pieces")
    shards = min(MAX_SHARDS, max(8, rows.count() // SHARD_ROWS))
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)).cast("int")
    rows = rows.withColumn("shard", shard)
    counts = rows.groupBy("length", "shard").count().collect()  # at most capacity x MAX_SHARDS rows
    ahead = np.zeros((capacity + 1, shards), dtype=np.int64)
    for row in counts:
        ahead[row["length"], row["shard"]] = row["count"]
    totals = ahead.sum(axis=1)
    ahead = np.cumsum(ahead, axis=1) - ahead
    plan = packing_plan({length: int(n) for length, n in enumerate(totals) if n}, capacity)
    shared = spark.sparkContext.broadcast((ahead, plan))
    within = Window.partitionBy("length", "shard").orderBy("doc_id", "piece", "ids_crc32")
    numbered = rows.withColumn("place", F.row_number().over(within) - 1)
    kept = [field for field in cut_pieces.schema]
    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead, plan = shared.value
        # One sorted key for (length, first rank), so that a search finds each piece's row of the plan.
        keys = (plan[:, 0] << 50) + plan[:, 1]
        for batch in batches:
            length, shard, place = (batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
                                    for name in ("length", "shard", "place"))
            rank = ahead[length, shard] + place
            row = plan[np.searchsorted(keys, (length << 50) + rank, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept), pa.array(row[:, 2] + rank - row[:, 1]),
                 pa.array(row[:, 3])], names=[*(field.name for field in kept), "sequence_id", "offset"])

    return numbered.mapInArrow(assign, f"{schema}, sequence_id bigint, offset bigint")


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """``sequence_id, n_tokens, ids``: the training sequences themselves, from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))
