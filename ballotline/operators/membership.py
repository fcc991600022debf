"""Flag rows whose key occurs in another (possibly large) set of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_membership(df: DataFrame, key: str, ids: DataFrame, ids_key: str, flag: str) -> DataFrame:
    """``df`` with a boolean column ``flag``: whether its ``key`` occurs among ``ids``.

    A semi join and an anti join on the same key share their exchanges, so
    neither side is aggregated: repeated or NULL ids in ``ids`` are harmless
    and a NULL key is simply not found.
    """
    keys = ids.select(F.col(ids_key).alias(key))
    found = df.join(keys, key, "left_semi").withColumn(flag, F.lit(True))
    missing = df.join(keys, key, "left_anti").withColumn(flag, F.lit(False))
    return found.unionByName(missing)
