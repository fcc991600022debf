"""A quality score from how well a text compresses.

Two zstandard dictionaries are trained, one on good and one on bad labelled
text.  A text like the good examples compresses better with the first one.  The
difference of the two compressed sizes, per byte of text, is turned into a
probability by a logistic curve fitted to further labelled texts.

Only the fit sees a bounded sample of texts, and those whole: they are compressed
in tasks, and pieces from anywhere in them make the dictionaries.  Every text is
scored whole, in its own task, with nothing shuffled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotline.llm.tables import small_batches, stored

# Each piece is compressed on its own, so that a long text can't fall back on
# its own history and the dictionaries count all the way through.
PIECE_BYTES = 1024
DICTIONARY_BYTES = 112_640
LEVEL = 3
# Bounds of the fit, per class: labelled texts for the dictionaries, pieces of them, and texts for the curve.
DICTIONARY_TEXTS = 1000
DICTIONARY_PIECES = 5000
CURVE_TEXTS = 1500
ACCEPT_AT = 0.7


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries and the curve score = 1 / (1 + exp(-(slope * difference + offset)))."""

    good: bytes
    bad: bytes
    slope: float
    offset: float


def _pieces(data: bytes) -> list[bytes]:
    return [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary),
                                    write_content_size=False, write_checksum=False, write_dict_id=False)


class _Difference:
    """(size with the bad dictionary - size with the good one) / bytes; 0 for an empty text."""

    def __init__(self, good: bytes, bad: bytes):
        self.good, self.bad = _compressor(good).compress, _compressor(bad).compress

    def __call__(self, text: str | None) -> float:
        data = (text or "").encode("utf-8", "replace")
        gained = sum(len(self.bad(piece)) - len(self.good(piece)) for piece in _pieces(data))
        return gained / len(data) if data else 0.0


def _fit_curve(differences: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, with a small ridge on the slope."""
    scale = float(np.std(differences)) or 1.0
    x = np.column_stack([differences / scale, np.ones(len(differences))])
    w, ridge = np.zeros(2), np.diag([1e-2, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (labels - p) - ridge @ w)
        w = w + step
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]) / scale, float(w[1])


def fit_quality(labelled: DataFrame, dictionary_texts: int = DICTIONARY_TEXTS,
                dictionary_pieces: int = DICTIONARY_PIECES) -> QualityModel | None:
    """Fit on the rows of ``training_rows``; None unless both classes have texts.

    In order of a hash of their ids, up to ``dictionary_texts`` texts of a class
    train its dictionary and the others the curve.  Only ids, the chosen pieces
    and one number per text reach the driver.
    """
    small_batches(labelled.sparkSession)
    labelled = stored(labelled.filter(F.length("text") > 0), "labelled-texts")
    turns, counts = {0: [], 1: []}, {}
    for doc_id, quality, class_rows in labelled.select("doc_id", "quality", "class_rows").collect():
        turns[quality].append(zlib.crc32(str(doc_id).encode()))
        counts[quality] = class_rows
    if not turns[0] or not turns[1]:
        return None
    turn, dictionaries, curve = F.crc32(F.col("doc_id").cast("string")), {}, []
    for quality, of_class in turns.items():
        # Few labels: a third of them still goes to the curve.
        cut = min(dictionary_texts, max(1, len(of_class) * 2 // 3))
        last = sorted(of_class)[cut - 1]
        rows = labelled.filter(F.col("quality") == quality)
        dictionaries[quality] = _train(_chosen_pieces(rows.filter(turn <= last), dictionary_pieces))
        curve.append(rows.filter(turn > last) if max(of_class) > last else rows)
    differences = _differences(dictionaries[1], dictionaries[0])(F.col("text"))
    found = curve[0].unionByName(curve[1]).select(differences, "quality").toArrow()
    x, y = (column.to_numpy().astype(float) for column in found.columns)
    slope, offset = _fit_curve(x, y)
    # The sample holds as many of either class as the bound allows; shift the curve back to their true shares.
    offset += math.log(counts[1] / counts[0]) - math.log(y.sum() / (len(y) - y.sum()))
    return QualityModel(dictionaries[1], dictionaries[0], slope, offset)


def _chosen_pieces(rows: DataFrame, count: int) -> list[bytes]:
    """Up to ``count`` pieces of the whole texts, chosen by their hash."""
    data = F.col("text").cast("binary")
    starts = F.sequence(F.lit(1), F.octet_length("text"), F.lit(PIECE_BYTES))
    pieces = rows.select(F.explode(F.transform(starts, lambda start: F.substring(data, start, F.lit(PIECE_BYTES)))).alias("piece"))
    return [row.piece for row in pieces.orderBy(F.xxhash64("piece"), "piece").limit(count).collect()]


def _train(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 4))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability that a text is good, 0 to 1; 0.5 without a model.

    NULL and empty texts score what a difference of 0 says.
    """
    if model is None:
        return F.lit(0.5)

    exponent = model.slope * _differences(model.good, model.bad)(text) + model.offset
    return 1 / (1 + F.exp(-F.greatest(F.least(exponent, F.lit(700.0)), F.lit(-700.0))))


def _differences(good: bytes, bad: bytes):
    """``_Difference`` as a function of a text column."""

    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of_text = _Difference(good, bad)
        for texts in batches:
            yield pd.Series([of_text(text) for text in texts], dtype=float)

    return difference


def training_rows(docs: DataFrame, labels: DataFrame, per_class: int = DICTIONARY_TEXTS + CURVE_TEXTS) -> DataFrame:
    """``doc_id, text, quality, class_rows`` of labelled documents outside the held-out fold.

    At most ``per_class`` labels of each class, chosen by a hash of their id, are
    broadcast to the documents, so no text is shuffled.  ``class_rows`` counts
    all labels of the class.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = [known.filter(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
              .withColumn("class_rows", F.lit(known.filter(F.col("quality") == quality).count())) for quality in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids, never used for fitting."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def scored(docs: DataFrame, model: QualityModel | None, accept_at: float = ACCEPT_AT) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    small_batches(docs.sparkSession)
    return (docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= accept_at).cast("int")))


def accepted(docs: DataFrame, model: QualityModel | None, accept_at: float = ACCEPT_AT) -> DataFrame:
    """The documents whose score reaches ``accept_at``, with their columns unchanged; all without a model."""
    small_batches(docs.sparkSession)
    return docs if model is None else docs.filter(quality_score(docs["text"], model) >= accept_at)
