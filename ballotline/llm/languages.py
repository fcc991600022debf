"""The language of a text, by prediction by partial matching.

For every language a tree of byte contexts says which byte follows the last few
ones how often.  A text is coded under each tree: a byte that a context knows
costs minus the logarithm of its share there; otherwise an escape is paid and
the next shorter context is asked.  The language that codes a text in the
fewest bits is its own.

The trees are frozen after the fit, so every code length is exact and texts are
scored on their own, in their tasks, with nothing shuffled.  All languages'
trees lie in one table per context length, and one look-up serves them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.llm.quality import held_out
from ballotline.llm.tables import small_batches, stored

# Bytes of the longest context.
ORDER = 4
# Texts that the trees are fitted to, about so many per language, chosen by a hash of their id.
ROWS_PER_LANGUAGE = 500
# A byte after a context of two bytes or more enters the tree when seen so often.
LEAST_SEEN = 2
UNKNOWN = "und"
# Bytes coded at once within a task.
STRIP = 1 << 18


def _grams(text: bytes) -> np.ndarray:
    """Every byte with the ORDER bytes before it as one integer, the byte lowest; zeros stand before the text."""
    data = np.frombuffer(b"\0" * ORDER + text, np.uint8).astype(np.int64)
    grams = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        grams |= data[ORDER - back:len(data) - back] << 8 * back
    return grams


def _shortened(grams: np.ndarray, order: int) -> np.ndarray:
    """The grams with only ``order`` bytes of context."""
    return grams & ((1 << 8 * (order + 1)) - 1)


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` values stand among sorted ``keys``, and whether they do."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass(frozen=True)
class ContextTrees:
    """Per context length: sorted grams with their code lengths in bits by language, and contexts with their escapes."""

    languages: list[str]
    grams: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Bits per gram and language, contexts starting at ``order`` bytes."""
        if order < 0:  # no context knows the byte: all 256 are alike
            return np.full((len(grams), len(self.languages)), 8.0, np.float32)
        grams = _shortened(grams, order)
        at, known = _found(self.grams[order], grams)
        bits = self.bits[order][at]
        missing = np.flatnonzero(~known)
        if len(missing):
            at, known = _found(self.contexts[order], grams[missing] >> 8)
            escape = np.where(known[:, None], self.escapes[order][at], 0)
            bits[missing] = escape + self.code_lengths(grams[missing], order - 1)
        return bits

    def text_bits(self, text: bytes) -> np.ndarray:
        """The whole text's code length in bits by language."""
        grams = _grams(text)
        total = np.zeros(len(self.languages))
        for at in range(0, len(grams), STRIP):
            total += self.code_lengths(grams[at:at + STRIP], len(self.grams) - 1).sum(axis=0, dtype=np.float64)
        return total


def context_trees(counts: pd.DataFrame) -> ContextTrees | None:
    """Trees from ``lang, context_bytes, gram, seen``; None without rows."""
    if counts.empty:
        return None
    names = sorted(counts["lang"].unique())
    trees = ContextTrees(names, [], [], [], [])
    for order in range(int(counts["context_bytes"].max()) + 1):
        rows = counts[counts["context_bytes"] == order]
        language = np.searchsorted(names, rows["lang"].to_numpy(dtype=str))
        grams, at = np.unique(rows["gram"].to_numpy(), return_inverse=True)
        contexts, under = np.unique(grams >> 8, return_inverse=True)
        seen = np.zeros((len(grams), len(names)))
        seen[at, language] = rows["seen"]
        total, kinds = np.zeros((2, len(contexts), len(names)))
        np.add.at(total, under, seen)
        np.add.at(kinds, under, seen > 0)
        known = kinds > 0
        escapes = np.where(known, np.log2(np.where(known, total + kinds, 1)) - np.log2(np.where(known, kinds, 1)), 0)
        own = np.log2((total + kinds)[under], where=known[under], out=np.zeros_like(seen)) - np.log2(np.maximum(seen, 1))
        shorter = trees.code_lengths(grams, order - 1)
        trees.bits.append(np.where(seen > 0, own, escapes[under] + shorter).astype(np.float32))
        trees.grams.append(grams)
        trees.contexts.append(contexts)
        trees.escapes.append(escapes.astype(np.float32))
    return trees


def training_rows(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """``lang, text`` of about ``rows_per_language`` texts of each language outside the held-out fold; all of rarer ones."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = stored(known.groupBy(F.col("lang").cast("string").alias("lang")).agg(F.count("*").alias("rows")), "language-sizes")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / F.lit(float(2 ** 53))
    return (known.select(F.col("lang").cast("string").alias("lang"), "text", draw.alias("draw")).join(sizes, "lang")
            .filter(F.col("draw") * F.col("rows") < rows_per_language).select("lang", "text"))


def fit_languages(labelled: DataFrame, order: int = ORDER, least_seen: int = LEAST_SEEN) -> ContextTrees | None:
    """Context trees of ``labelled`` (lang, text), counted in tasks over whole texts; None without texts."""
    small_batches(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams = _grams(text.as_py())
                for context in range(order + 1):
                    found, seen = np.unique(_shortened(grams, context), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(found), pa.string()), pa.array(np.full(len(found), context, np.int32)),
                         pa.array(found), pa.array(seen.astype(np.int64))], names=["lang", "context_bytes", "gram", "seen"])

    texts = labelled.select("lang", F.col("text").cast("binary").alias("text"))
    counts = (texts.mapInArrow(count, "lang string, context_bytes int, gram long, seen long")
              .groupBy("lang", "context_bytes", "gram").agg(F.sum("seen").alias("seen"))
              .filter((F.col("context_bytes") < 2) | (F.col("seen") >= least_seen)))
    return context_trees(counts.toArrow().to_pandas())


def language(text: Column, trees: ContextTrees | None) -> Column:
    """Struct of ``lang_pred`` and ``score``, the language's probability if all were equally likely before."""
    if trees is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for data in texts:
                bits = trees.text_bits(data) if data is not None else None
                best = None if bits is None else int(np.argmin(bits))
                found.append((UNKNOWN, 0.0) if best is None else
                             (trees.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Only texts with a letter are coded.
    return predict(F.when(text.rlike(r"\p{L}"), text.cast("binary")))


def predicted(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document, whole texts read.

    NULL texts, texts without a letter, and all texts without a fitted tree are
    'und' with a score of 0.  Equal code lengths go to the first language by name.
    """
    small_batches(docs.sparkSession)
    return docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                       language(F.col("text"), trees).alias("found")).select("doc_id", "held_out", "found.*")
