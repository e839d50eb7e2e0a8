"""A portable, partition-independent row hash used for every seeded draw.

``h`` is the first 15 hex digits of ``md5('<seed>:<key>')`` read as a bigint.
It depends only on the seed and the key, never on partitioning or row order,
and the same value is easy to compute in SQL engines, e.g. for seed 42 and
key 7 it is 378345120718761312.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of bits in h (15 hex digits).
HASH_BITS = 60


def row_hash(key: str | Column, seed: int | str | Column = 42) -> Column:
    key_col = F.col(key) if isinstance(key, str) else key
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat(seed_col.cast("string"), F.lit(":"), key_col.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, one to one (the splitmix64 finaliser), for draws inside numpy work."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))
