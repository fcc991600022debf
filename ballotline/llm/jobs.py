"""Whole jobs over a folder of corpus tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotline.llm import (exact_search, languages, lexical_search, licenses, mixing, neighbours, packing, quality,
                            repeats, secrets, simhash, token_counts)
from ballotline.llm.bpe import tokenizer_file
from ballotline.llm.tables import read
from ballotline.session import configure

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
QUERY_EVERY = 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read(configure(spark), tables_dir, name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a model fitted to the labels outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(quality.training_rows(docs, _table(spark, tables_dir, "labels")))
    return quality.scored(docs, model)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1024 tokens."""
    docs = _table(spark, tables_dir, "documents")
    return packing.packed(packing.pieces(docs, tokenizer_file(VOCABULARY)))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th id, by inner product."""
    return neighbours.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, whether it is over 512 tokens, and where it would be cut."""
    docs = _table(spark, tables_dir, "documents")
    return token_counts.token_counts(docs, tokenizer_file(VOCABULARY), TOKEN_LIMIT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return repeats.without_repeats(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence and rights notices."""
    return licenses.mark_digest(licenses.license_marks(_table(spark, tables_dir, "documents")))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every 20th id, exactly."""
    return exact_search.top_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def document_secrets(spark: SparkSession, tables_dir: str, ledger_folder: str | None = None) -> DataFrame:
    """Every document's secrets, each distinct text scanned once.

    With ``ledger_folder`` what was scanned is remembered there, and the next
    run scans only texts and rules that are new.
    """
    docs = _table(spark, tables_dir, "documents")
    ledger = secrets.kept_ledger(docs, ledger_folder) if ledger_folder else secrets.updated_ledger(docs)
    return secrets.finding_digest(secrets.findings(docs, ledger))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, by its source's target."""
    sizes = mixing.stored(mixing.sized(_table(spark, tables_dir, "documents")), "document-sizes")
    return mixing.source_mix(sizes, mixing.mixing_plan(sizes))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, from trees fitted to documents outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    return languages.predicted(docs, languages.fit_languages(languages.training_rows(docs)))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return lexical_search.ranked_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
