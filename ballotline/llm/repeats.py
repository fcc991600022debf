"""Remove long byte strings that occur more than once in a corpus.

The texts are parsed into phrases in the manner of prefix-free parsing: a rolling
hash triggers where it is smallest within a window, so equal stretches of text
get equal phrases wherever they stand.  Every start of a long string belongs to
one trigger, the same one in each of its occurrences.

* Phrases with their surroundings make the dictionary.  They are sorted across
  the cluster by what follows the trigger, which brings all possible repeats together.
* If a phrase's whole neighbourhood occurs again, so does every long string that
  starts in it.  If what all of them have in common is unique, none does.
* Only the starts in between, near the ends of repeated stretches, are compared
  string by string.

Copies within a task collapse before they are sorted, and the sort splits a
phrase that very many documents share, so no task gets all of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.llm.tables import small_batches, stored

LENGTH = 400
# Starts that can share a trigger.  Smaller windows mean more phrases and fewer starts to compare one by one.
WINDOW = 100
HASHED_BYTES = 8
# Phrases that a task holds before it sorts out copies among them.
HELD_PHRASES = 1 << 19
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TOP = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)
_PHRASES = "after bigint, whole bigint, copies int, doc bigint, version int, first int, last int"
_FOUND = "doc bigint, version int, first int, last int, certain boolean, compare boolean"


def phrases(data: bytes, length: int = LENGTH, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Triggers of a text, and the first and last start of the long strings that belong to each.

    A string belongs to the smallest hash of its first ``window`` places, the
    last one of equals, which depends on the string alone.
    """
    starts = len(data) - length + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 3
    places = starts + window - 1
    mixed = np.ndarray((places,), "<u8", buffer=data, strides=(1,)) * _SPREAD
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    keys = np.full(-(-places // window) * window, np.iinfo(np.uint64).max)
    keys[:places] = (mixed & _TOP) | (_LOW - np.arange(places, dtype=np.uint64))
    blocks = keys.reshape(-1, window)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(to_come[:starts], so_far[window - 1:window - 1 + starts])
    triggers = (_LOW - (smallest & _LOW)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(triggers[1:] != triggers[:-1]) + 1])
    last = np.concatenate([first[1:], [starts]]) - 1
    return triggers[first], first, last


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, doc, version, text``: texts with a key, the id (or a hash of the text without one) and a text hash."""
    text = F.coalesce(F.col("text"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.xxhash64(text)).alias("doc"),
                       F.hash(text).alias("version"), text.alias("text"))


def _sent(texts: DataFrame) -> DataFrame:
    """``texts`` as ``data``, compressed, to be joined with what was found in them."""
    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            data = pa.array([pack(text.encode("utf-8", "replace")) for text in batch.column("text").to_pylist()],
                            pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in ("doc_id", "doc", "version")), data],
                                             names=["doc_id", "doc", "version", "data"])

    return texts.mapInArrow(compress, "doc_id bigint, doc bigint, version int, data binary")


def _collapsed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Phrases of some texts; copies of one neighbourhood among them are known to be repeated.

    One of them goes on to be sorted, as two copies.  The others only carry their
    result, under keys that spread them evenly, and as one row where they adjoin.
    """
    after, whole, doc, version, first, last = (np.concatenate(column) for column in zip(*held))
    _, one, which, count = np.unique(np.stack([after, whole], axis=1), axis=0, return_index=True,
                                     return_inverse=True, return_counts=True)
    chosen = np.zeros(len(after), bool)
    chosen[one] = True
    copies = np.where(chosen, np.minimum(count[which.ravel()], 2), 0).astype(np.int32)
    rest = np.flatnonzero(~chosen)
    if len(rest):
        adjoins = ((np.diff(rest) == 1) & (doc[rest[1:]] == doc[rest[:-1]]) & (version[rest[1:]] == version[rest[:-1]])
                   & (first[rest[1:]] == last[rest[:-1]] + 1))
        begins = np.concatenate([[True], ~adjoins])
        ends = np.concatenate([~adjoins, [True]])
        last[rest[begins]] = last[rest[ends]]
        rest = rest[begins]
        after[rest] = (doc[rest].astype(np.uint64) * _SPREAD + first[rest].astype(np.uint64)) * _SPREAD
    rows = np.concatenate([np.flatnonzero(chosen), rest])
    columns = [after.view(np.int64), whole.view(np.int64), copies, doc, version.astype(np.int32),
               first.astype(np.int32), last.astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(column[rows]) for column in columns],
                                      names=["after", "whole", "copies", "doc", "version", "first", "last"])


def _repeated(parsed: DataFrame) -> DataFrame:
    """Phrases that aren't unique in the corpus, from all ``parsed`` ones.

    ``certain`` says that all strings starting between ``first`` and ``last``
    occur again.  ``compare`` marks those that only may, and for each different
    neighbourhood of their phrase one to compare them with.

    In sorted order a phrase's equals stand next to it, so each row needs only
    its two neighbours.  Rows at a partition's edge are compared to be safe.
    """
    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge, held = None, None  # the row before the held one, and the last row so far, whose successor isn't known
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            found = judge(rows, edge)
            if rows.num_rows > 1:
                yield found.slice(0, rows.num_rows - 1).filter(wanted(found.slice(0, rows.num_rows - 1)))
                edge = (rows["after"][-2].as_py(), rows["whole"][-2].as_py())
            held = rows.slice(rows.num_rows - 1)
        if held is not None:
            found = judge(held, edge)
            yield found.filter(wanted(found))

    def wanted(found: pa.RecordBatch) -> pa.Array:
        return pa.array(found["certain"].to_numpy(zero_copy_only=False) | found["compare"].to_numpy(zero_copy_only=False))

    def judge(rows: pa.RecordBatch, before: tuple[int, int] | None) -> pa.RecordBatch:
        after, whole, copies = (rows[name].to_numpy() for name in ("after", "whole", "copies"))
        same_after, same_whole = np.ones(len(after) + 1, bool), np.zeros(len(after) + 1, bool)
        same_after[1:-1] = after[1:] == after[:-1]
        same_whole[1:-1] = same_after[1:-1] & (whole[1:] == whole[:-1])
        if before is not None:
            same_after[0] = before[0] == after[0]
            same_whole[0] = same_after[0] and before[1] == whole[0]
        certain = (copies != 1) | same_whole[:-1] | same_whole[1:]
        compare = (copies > 0) & ((same_after & ~same_whole)[:-1] | (same_after & ~same_whole)[1:])
        return pa.RecordBatch.from_arrays(
            [*(rows[name] for name in ("doc", "version", "first", "last")), pa.array(certain), pa.array(compare)],
            names=["doc", "version", "first", "last", "certain", "compare"])

    return (parsed.repartitionByRange("after", "whole").sortWithinPartitions("after", "whole")
            .mapInArrow(sift, _FOUND))


def _held_back(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Phrases of many texts at a time, collapsed."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(part[0])
        if rows >= HELD_PHRASES:
            yield _collapsed(held)
            held, rows = [], 0
    if rows:
        yield _collapsed(held)


def _parsed(texts: DataFrame, length: int, window: int) -> DataFrame:
    """Every phrase of the corpus with hashes of what follows its trigger and of its whole neighbourhood."""
    shared = length - window + 1  # bytes from the trigger on that all long strings of a phrase hold
    digest = xxhash.xxh3_64_intdigest

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for doc, version, text in zip(*(batch.column(name).to_pylist() for name in ("doc", "version", "text"))):
                data = text.encode("utf-8", "replace")
                triggers, first, last = phrases(data, length, window)
                at = list(zip(triggers.tolist(), first.tolist(), last.tolist()))
                yield (np.array([digest(data[t:t + shared]) for t, _, _ in at], np.uint64),
                       np.array([digest(data[a:b + length], t - a) for t, a, b in at], np.uint64),
                       np.full(len(at), doc), np.full(len(at), version), first, last)

    return texts.select("doc", "version", "text").mapInArrow(lambda batches: _held_back(spans(batches)), _PHRASES)


def _strings(marked: DataFrame, length: int) -> DataFrame:
    """Every long string of the stretches to ``compare`` in ``data``, as a phrase of one start."""
    digest = xxhash.xxh3_128_intdigest

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, version, packed, stretches in zip(
                    *(batch.column(name).to_pylist() for name in ("doc", "version", "data", "compare"))):
                data = unpack(packed)
                starts = [start for stretch in stretches for start in range(stretch["first"], stretch["last"] + 1)]
                halves = np.array([divmod(digest(data[start:start + length]), 1 << 64) for start in starts],
                                  np.uint64).reshape(-1, 2)
                places = np.array(starts, np.int64)
                yield (halves[:, 0], halves[:, 1], np.full(len(starts), doc), np.full(len(starts), version),
                       places, places.copy())

    return marked.select("doc", "version", "data", "compare").mapInArrow(
        lambda batches: _held_back(spans(batches)), _PHRASES)


def _by_text(found: DataFrame, flag: str) -> DataFrame:
    """``doc, version`` and the flagged stretches of each text as an array."""
    return found.filter(flag).groupBy("doc", "version").agg(F.collect_set(F.struct("first", "last")).alias(flag))


def without_repeats(docs: DataFrame, length: int = LENGTH, window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings don't cross documents, may overlap, and are
    judged on the texts as given.  Returns ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256`` per row of ``docs``, and with ``keep_text`` the ``kept`` bytes.
    A NULL text counts as empty.  Rows that repeat a document are repeats of it.
    """
    small_batches(docs.sparkSession)
    texts = _texts(docs)
    found = stored(_repeated(_parsed(texts, length, window)), "repeated-phrases")
    compared = _sent(texts).join(_by_text(found, "compare"), ["doc", "version"])
    strings = _repeated(_strings(compared, length)).filter("certain").select("doc", "version", "first", "last", "certain")
    repeated = _by_text(found.select(*strings.columns).unionByName(stored(strings, "repeated-strings")), "certain")
    fields = [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint"),
              ("kept_sha256", "string")] + [("kept", "binary")] * keep_text

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            rows = []
            for packed, stretches in zip(batch.column("data").to_pylist(), batch.column("certain").to_pylist()):
                data = np.frombuffer(unpack(packed), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                for stretch in stretches or ():
                    edges[stretch["first"]] += 1
                    edges[stretch["last"] + length] -= 1
                removed = np.cumsum(edges)[:-1] > 0
                kept = data[~removed].tobytes()
                spans = int(removed[:1].sum()) + int((removed[1:] & ~removed[:-1]).sum())
                rows.append((len(data), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest())
                            + ((kept,) if keep_text else ()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            columns = [pa.array([row[i] for row in rows], kinds[i]) for i in range(len(fields) - 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=[name for name, _ in fields])

    joined = _sent(texts).join(repeated, ["doc", "version"], "left")
    return joined.select("doc_id", "data", "certain").mapInArrow(cut, ", ".join(f"{name} {kind}" for name, kind in fields))
