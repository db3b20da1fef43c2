"""Deterministic hash-based sampling and splitting.

Each value is a hash of a key, so it does not depend on row order, partitioning or task retries, and
rows with the same key get the same result. Different salts give independent values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 17

_MANTISSA_BITS = 53


def hash_uniform(key: str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Hash the key to a uniformly distributed value in [0, 1)."""
    key_hash = F.xxhash64(F.lit(f"{seed}:{salt}"), F.col(key))
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def in_training_split(key: str, polarity: str, seed: int = DEFAULT_SEED) -> Column:
    """Check whether the key is in the training split, not the test split, for ``polarity``."""
    return hash_uniform(key, f"split:{polarity}", seed) < 0.5


def assign_fold(key: str, num_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign the key to a cross-validation fold, from 0 to ``num_folds - 1``."""
    return F.floor(hash_uniform(key, "fold", seed) * num_folds).cast("int")


def in_sample(key: str, fraction: float, seed: int = DEFAULT_SEED) -> Column:
    """Check whether the key is sampled. A larger fraction selects a superset; 1 selects all."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, got {fraction}")
    return hash_uniform(key, "sample", seed) < fraction
