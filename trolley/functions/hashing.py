"""Seeded hashes for repeatable sampling.

Sampling by hash instead of a random-number stream makes every draw a fixed
function of (salt, seed, key): reruns, retries of lost tasks and different
partitionings all pick the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def sample_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """A 64-bit hash of the salt, the seed and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(salt), F.lit(int(seed)), *cols)


def unit_hash(salt: str, seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1), uniform over keys, from the low 53 bits of the hash."""
    return (sample_hash(salt, seed, *keys).bitwiseAND(F.lit(_MANTISSA)).cast("double")
            / F.lit(float(1 << 53)))
