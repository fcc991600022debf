"""Language prediction: code lengths against a plain model, and accuracy on held-out texts."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ballotline.llm import languages

ORDER = 2


def _plain_bits(training: list[bytes], text: bytes) -> float:
    """Code length with every context kept, counted and escaped byte by byte."""
    seen = Counter()
    for data in training:
        padded = b"\0" * ORDER + data
        for at in range(ORDER, len(padded)):
            for order in range(ORDER + 1):
                seen[padded[at - order:at], padded[at]] += 1
    followers = {}
    for (context, byte), count in seen.items():
        followers.setdefault(context, {})[byte] = count
    bits, padded = 0.0, b"\0" * ORDER + text
    for at in range(ORDER, len(padded)):
        for order in range(ORDER, -1, -1):
            known = followers.get(padded[at - order:at])
            if known:
                total = sum(known.values()) + len(known)
                if padded[at] in known:
                    bits -= math.log2(known[padded[at]] / total)
                    break
                bits -= math.log2(len(known) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_model(spark):
    training = {"xx": ["abracadabra", "bra bra"], "yy": ["été à la plage", "la"]}
    rows = [(lang, text) for lang, texts in training.items() for text in texts]
    trees = languages.fit_languages(spark.createDataFrame(rows, "lang string, text string"), ORDER, least_seen=1)
    assert trees.languages == ["xx", "yy"]
    for text in ("abra", "plage été", "zzz", "", "\0\0", "la bra" * 50):
        wanted = [_plain_bits([t.encode() for t in training[lang]], text.encode()) for lang in trees.languages]
        assert trees.text_bits(text.encode()) == pytest.approx(wanted, rel=1e-5)


def test_held_out_accuracy_and_odd_rows(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    trees = languages.fit_languages(languages.training_rows(docs))
    judged = languages.predicted(docs, trees).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (None, "the nation and the thing"), (5, "ed the of " * 200_000)],
                                "doc_id long, text string").withColumn("score", F.lit("x"))
    found = languages.predicted(odd, trees).collect()
    assert [row.lang_pred for row in found] == ["und", "und", "und", "en", "en"]
    assert all(0 <= row.score <= 1 for row in found) and found[0].score == 0


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    for table in (docs, docs.limit(0)):
        trees = languages.fit_languages(languages.training_rows(table))
        assert trees is None
        assert [row.lang_pred for row in languages.predicted(docs, trees).collect()] == ["und"]
