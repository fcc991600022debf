"""Repeatable uniform assignment of a key to one of n slots.

The slot depends only on the seed and the key, never on partitioning or run:
the first 8 hex digits of md5('<seed>:<key>') read as an unsigned number,
modulo n.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def slot_of(key: Column, n: int | Column, seed: int = DEFAULT_SEED) -> Column:
    """Slot in [0, n) for ``key``; NULL for a NULL key."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(h, n_col.cast("bigint")).cast("int")
