"""Deterministic pseudo-random numbers derived only from a seed and a row's keys.

Unlike ``rand()``, the results are stable across task retries and repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """Return the first 32 bits of ``md5('<seed>:<key>:<key>...')`` as a non-negative integer."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_bucket(n_buckets: int, seed: int | str, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed bucket id in ``[0, n_buckets)``."""
    return (seeded_hash(seed, *keys) % n_buckets).cast("int")


def seeded_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Hash the keys to a uniformly distributed value in the open interval (0, 1)."""
    return (seeded_hash(seed, *keys) + 0.5) / float(2**32)
