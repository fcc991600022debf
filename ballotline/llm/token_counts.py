"""Token counts of whole texts, at every prefix.

Each text gets the exact token count of all its prefixes in one pass, so its
length, whether it is over a limit and where it would have to be cut are lookups
rather than new encodings.  Texts are counted where they are read; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotline.llm.bpe import ByteBpe, PrefixCounts
from ballotline.llm.tables import small_batches


def token_counts(docs: DataFrame, tokenizer: str, budget: int, keep_prefixes: bool = False) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, fit_chars`` per document, as the vocabulary file encodes it.

    ``fit_chars`` is the length in characters of the longest prefix of at most
    ``budget`` tokens.  With ``keep_prefixes``, ``prefix_tokens`` holds the count
    at every character's end, to answer other budgets later.  A NULL text counts
    as empty: 0 bytes and tokens.
    """
    small_batches(docs.sparkSession)
    fields = [("doc_id", docs.schema["doc_id"].dataType.simpleString()), ("n_bytes", "bigint"), ("n_tokens", "bigint"),
              ("fit_chars", "bigint")] + [("prefix_tokens", "array<int>")] * keep_prefixes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = PrefixCounts(ByteBpe(tokenizer))
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tokens, fit, kept = [], [], []
            for counts in prefixes.batch(texts):
                tokens.append(int(counts[-1]) if len(counts) else 0)
                within = np.flatnonzero(counts <= budget)
                fit.append(int(within[-1]) + 1 if len(within) else 0)
                if keep_prefixes:
                    kept.append(counts)
            columns = [batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()),
                       pa.array(tokens, pa.int64()), pa.array(fit, pa.int64())]
            if keep_prefixes:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=[name for name, _ in fields])

    counted = docs.select("doc_id", "text").mapInArrow(count, ", ".join(f"{name} {kind}" for name, kind in fields))
    rest = ["prefix_tokens"] * keep_prefixes
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > budget).alias("over_limit"),
                          "fit_chars", *rest)
