"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; ``run``
writes each result as Parquet and hands it, read back, to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotline.llm import mixing, packing, quality, secrets, simhash
from ballotline.llm.bpe import tokenizer_file
from ballotline.llm.jobs import VOCABULARY
from ballotline.llm.tables import read, stored
from ballotline.session import configure


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones outside the held-out fold."""
    configure(spark)
    model = quality.fit_quality(quality.training_rows(docs, read(spark, tables_dir, "labels")))
    return quality.accepted(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    configure(spark)
    return simhash.representatives(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    configure(spark)
    return secrets.redacted(docs, secrets.updated_ledger(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    configure(spark)
    return mixing.mixed(docs, mixing.mixing_plan(stored(mixing.sized(docs), "document-sizes")))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces, with their ids, placed in training sequences."""
    configure(spark)
    return packing.packed(packing.pieces(docs, tokenizer_file(VOCABULARY), keep_ids=True))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read(configure(spark), tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
