"""Near-duplicate documents by SimHash fingerprints, compared exactly in tiles.

A fingerprint sums up the hashes of a text's word shingles in 64 bits; near
copies differ in few of them.  Distinct fingerprints are sorted into tiles by
how many bits are set in each quarter.  Two fingerprints within the radius have
bit counts that differ by no more than the radius in total, so all other pairs
of tiles are skipped; the rest are compared in full with exclusive-or and bit
counts.  Links are then joined into components on the cluster.

Exact copies share a fingerprint and are compared once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.llm.tables import small_batches, stored

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
# Shingles whose bits are counted at once.
STRIP = 1 << 14
# Cells of one comparison.
CELLS = 1 << 21
# Fingerprints of a tile, and fingerprints to compare them with, that meet in one group; larger tiles are split.
HOME_ROWS, VISITING_ROWS = 1 << 15, 1 << 18


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """A bit is set if more than half of the shingles' XXH64 hashes have it; 0 without words.

    A-Z count as lower case.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    columns = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest, ones, count = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64), len(columns[-1])
    hashes = np.fromiter((digest(shingle, seed) for shingle in map(b" ".join, zip(*columns))), np.uint64, count)
    for at in range(0, count, STRIP):
        bits = np.unpackbits(hashes[at:at + STRIP].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keys: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, further long columns ``keys``, and ``fingerprint``, the 64 bits as a signed long."""
    names = ["doc_id", *keys]
    small_batches(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text, shingle_words) for text in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(bits.view(np.int64))],
                                             names=[*names, "fingerprint"])

    return docs.select(*[F.col(name).cast("long").alias(name) for name in names], "text").mapInArrow(
        compute, ", ".join(f"{name} bigint" for name in [*names, "fingerprint"]))


def _tile_shifts(radius: int) -> list[int]:
    """How far apart the numbers of two tiles to be compared can be, one of each pair of opposite shifts."""
    steps = [step for step in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, step)) <= radius]
    return [sum(part << 8 * i for i, part in enumerate(step)) for step in steps if step > (0, 0, 0, 0)]


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each node's component, for links a - b between nodes 0 to count - 1."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (a, b):
            np.minimum.at(new, end, low)
            np.minimum.at(new, root[end], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(home: np.ndarray, home_id: np.ndarray, others: np.ndarray, other_id: np.ndarray,
             radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within a tile and from it to the others, thinned to one per node that keeps all connected."""
    bits = np.concatenate([home, others])
    ids = np.concatenate([home_id, other_id])
    a = b = np.zeros(0, np.int64)
    rows = max(1, CELLS // len(home))
    for at in range(0, len(bits), rows):
        near = np.bitwise_count(bits[at:at + rows, None] ^ home[None, :]) <= radius
        row, column = np.nonzero(near)
        other = row + at != column
        a, b = np.concatenate([a, row[other] + at]), np.concatenate([b, column[other]])
        if len(a) > 4 * len(bits):
            a, b = _thinned(len(bits), a, b)
    a, b = _thinned(len(bits), a, b)
    return ids[a], ids[b]


def _thinned(count: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    root = _roots(count, a, b)
    linked = np.flatnonzero(root != np.arange(count))
    return linked, root[linked]


def _places(tiles: DataFrame, shifts: Column, home_rows: int, visiting_rows: int) -> DataFrame:
    """``tile, blocks, parts``: how far each tile's fingerprints, and those visiting it, are split.

    ``tiles`` counts the fingerprints per tile.  Bit counts allow at most 17 ** 4 tiles.
    """
    met = tiles.withColumn("shift", F.explode(shifts)).groupBy((F.col("own") + F.col("shift")).alias("tile")).agg(
        F.sum(F.when(F.col("shift") == 0, F.col("count"))).alias("home"), F.sum("count").alias("all"))
    return met.filter("home > 0").select("tile", F.ceil(F.col("home") / home_rows).cast("int").alias("blocks"),
                                         F.ceil(F.col("all") / visiting_rows).cast("int").alias("parts"))


def links(distinct: DataFrame, radius: int = RADIUS, home_rows: int = HOME_ROWS,
          visiting_rows: int = VISITING_ROWS) -> DataFrame:
    """``a, b``: links between ``id``s of distinct ``fingerprint``s at most ``radius`` bits apart.

    Links are thinned within each tile; no connection is lost.  Tiles with more
    than ``home_rows`` or ``visiting_rows`` fingerprints are dealt over several
    groups, in which every pair still meets.
    """
    quarter = [F.bit_count(F.shiftright("fingerprint", 16 * i).bitwiseAND(F.lit(0xFFFF))).cast("long") + radius
               for i in range(4)]
    tile = sum((F.shiftleft(part, 8 * i) for i, part in enumerate(quarter)), F.lit(0).cast("long"))
    shifts = F.array(*[F.lit(shift).cast("long") for shift in [0, *_tile_shifts(radius)]])
    owned = distinct.select("id", "fingerprint", tile.alias("own"))
    places = F.broadcast(_places(owned.groupBy("own").count(), shifts, home_rows, visiting_rows))

    block, part = (F.pmod(F.xxhash64("id", F.lit(name)), F.col(name)).cast("int") for name in ("blocks", "parts"))
    blocks, parts = (F.sequence(F.lit(0), F.col(name) - 1) for name in ("blocks", "parts"))

    def group(block: Column, part: Column, visits: bool) -> Column:
        return F.struct(F.xxhash64("tile", block, part).alias("tile"), F.lit(visits).alias("visits"))

    # A fingerprint stays in its own block, for every part of the visitors, and visits the tile's later blocks.
    at_home = F.concat(F.transform(parts, lambda p: group(block, p, False)),
                       F.transform(F.filter(blocks, lambda b: b > block), lambda b: group(b, part, True)))
    visiting = F.transform(blocks, lambda b: group(b, part, True))
    sent = (owned.withColumn("shift", F.explode(shifts)).withColumn("tile", F.col("own") + F.col("shift"))
            .join(places, "tile")
            .select(F.explode(F.when(F.col("shift") == 0, at_home).otherwise(visiting)).alias("place"), "id", "fingerprint")
            .select("place.*", "id", "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _tiles(batches):
            visits = table["visits"].to_numpy(zero_copy_only=False)
            ids, bits = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            if visits.all():
                continue
            a, b = _compare(bits[~visits], ids[~visits], bits[visits], ids[visits], radius)
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    return (sent.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a bigint, b bigint"))


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One table per tile from batches sorted by tile."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        numbers = batch.column("tile").to_numpy()
        cuts = [0, *(np.flatnonzero(numbers[1:] != numbers[:-1]) + 1).tolist(), len(numbers)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            if held and held[0]["tile"][0] != part["tile"][0]:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def components(edges: DataFrame) -> DataFrame:
    """``id, component``: for every id on a link (a, b), the smallest id it is connected to.

    Each round links all neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones, until nothing changes.  A round
    halves the paths; rounds are written to the work folder.
    """
    edges = stored(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.filter("a != b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))).filter("a != b").distinct(),
                       "links")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        state = new


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``radius`` differing bits.  Texts without words have fingerprint 0 and link
    like others.  Rows without a doc_id join no others and get a NULL component
    unless their fingerprint is shared.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    joined = components(links(distinct.filter("id is not null"), radius))
    labelled = stored(distinct.join(joined, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")), "fingerprint-components")
    return marked.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def representatives(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; columns stay.

    Rows are told apart by their doc_id and a hash of their text, so unrelated
    texts that share a doc_id are all kept, and rows without a doc_id are grouped
    too.  They represent a group only if none of its rows has a doc_id.
    """
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("_text_hash").alias("text_hash"))
    marked = fingerprints(keyed, shingle_words, ("_text_hash",))
    # Fingerprints are their own ids here, as one doc_id may have several.
    distinct = stored(marked.groupBy("fingerprint").agg(F.min(row).alias("row"))
                      .withColumn("id", F.col("fingerprint")), "distinct-fingerprints")
    joined = components(links(distinct, radius))
    kept = stored(distinct.join(joined, "id", "left").groupBy(F.coalesce("component", "id").alias("group"))
                  .agg(F.min("row").alias("row")).select("row.doc_id", "row.text_hash"), "representatives")
    chosen = keyed["doc_id"].cast("long").eqNullSafe(kept["doc_id"]) & (keyed["_text_hash"] == kept["text_hash"])
    return keyed.join(kept, chosen, "left_semi").dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
