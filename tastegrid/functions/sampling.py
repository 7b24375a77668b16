"""Deterministic split and fold assignment based on a hash of each row's key.

Unlike ``randomSplit``, assignments are stable across repartitioning and task retries. Duplicate
rows always get the same assignment, so a rating cannot leak between the training and test sets.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults for splitting and cross-validation.
SEED = 48
SPLIT_WEIGHTS = {"train": 0.9, "test": 0.1}
FOLDS = 3


def uniform(key: Column, seed: int, salt: str) -> Column:
    """Hash a key to a uniform value in [0, 1). Different salts give independent values."""
    key_hash = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(key_hash, 11) / float(1 << 53)


def assign_split(
    key: Column, weights: Mapping[str, float] = SPLIT_WEIGHTS, seed: int = SEED
) -> Column:
    """Return the name of the split a key is assigned to. Weights need not sum to one."""
    total = sum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError(f"weights must not be negative or all zero: {dict(weights)}")
    draw = uniform(key, seed, "split") * total
    *splits, last_split = weights
    bounds = accumulate(weights.values())
    return F.coalesce(
        *(F.when(draw < bound, split) for split, bound in zip(splits, bounds)),
        F.lit(last_split),
    )


def assign_fold(key: Column, num_folds: int = FOLDS, seed: int = SEED) -> Column:
    """Return a key's zero-based cross-validation fold, independent of its split assignment."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")
    return F.floor(uniform(key, seed, "fold") * num_folds).cast("int")


def held_out(key: Column) -> Column:
    """Check whether a key is in the fixed 10% holdout set used to compare models.

    Uses unseeded MD5 so that other tools can select the same rows.
    """
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") % 10 == 0
