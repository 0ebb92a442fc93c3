"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike ``rand`` or ``DataFrame.sample``, they do not depend on row order or partitioning, so task
retries are reproducible, duplicate rows get the same value and new rows do not affect existing ones.
Values generated with different salts are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# A double represents integers of up to 53 bits exactly.
RANDOM_BITS = 53


def ticket(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniform integer in ``[0, 2 ** RANDOM_BITS)``."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{salt}:{seed}"), key), 64 - RANDOM_BITS
    )


def uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniform double in ``[0, 1)``."""
    return ticket(key, salt, seed) / float(2**RANDOM_BITS)
