"""Deterministic sampling, splitting and class balancing, based on a seeded hash of each row's key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED, RANDOM_BITS, ticket, uniform
from plaudit.session import materialize

TRAIN_VALIDATION_TEST = {"train": 0.64, "validation": 0.16, "test": 0.20}
TRAIN_TEST = {"train": 0.8, "test": 0.2}

# The exact cutoff search resolves HISTOGRAM_BITS bits per pass, until it needs to collect at most
# CUTOFF_CANDIDATES rows.
HISTOGRAM_BITS = 12
CUTOFF_CANDIDATES = 4096


class EmptyClassError(ValueError):
    """Raised when a class required for balancing or training has no rows."""


def in_sample(
    fraction: float, key: str = "review_id", seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects each key with probability ``fraction``.

    For a given seed, smaller samples are subsets of larger ones.
    """
    return uniform(key, "sample", seed) < fraction


def sample_rows(
    rows: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample keys without replacement and return their rows."""
    return rows.filter(in_sample(fraction, key, seed))


def assign_split(
    rows: DataFrame,
    key: str = "review_id",
    weights: Mapping[str, float] = TRAIN_VALIDATION_TEST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column, choosing each name in ``weights`` with probability proportional to its weight."""
    random_value = uniform(key, "split", seed) * sum(weights.values())
    *names, last_name = weights
    branches = [
        F.when(random_value < bound, name)
        for name, bound in zip(names, accumulate(weights.values()))
    ]
    return rows.withColumn("split", F.coalesce(*branches, F.lit(last_name)))


def fold_number(
    n_folds: int = 3, key: str = "review_id", seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed, zero-based cross-validation fold index."""
    return (ticket(key, "fold", seed) % n_folds).cast("int")


def count_rows_per_class(rows: DataFrame, n_classes: int = 2) -> list[int]:
    """Return the row count of each class, indexed by ``label``."""
    return list(_class_counts(rows, n_classes).first().sizes)


def require_all_classes(class_sizes: Sequence[int]) -> None:
    """Raise ``EmptyClassError`` if any class is empty."""
    if 0 in class_sizes:
        raise EmptyClassError(
            f"class {class_sizes.index(0)} has no rows; the class sizes are {list(class_sizes)}"
        )


def class_balance(rows: DataFrame) -> DataFrame:
    """Return ``(label, n_rows, is_minority, keep_fraction)`` for labels 0 and 1. On a tie, 0 is the minority."""
    classes = _class_counts(rows, 2).selectExpr(
        "sizes", "posexplode(sizes) AS (label, n_rows)"
    )
    return classes.selectExpr(
        "label",
        "n_rows",
        "label = array_position(sizes, array_min(sizes)) - 1 AS is_minority",
        "try_divide(array_min(sizes), n_rows) AS keep_fraction",
    )


def _class_counts(rows: DataFrame, n_classes: int) -> DataFrame:
    count_exprs = ", ".join(f"count_if(label = {label})" for label in range(n_classes))
    return rows.selectExpr(f"array({count_exprs}) AS sizes")


def in_balanced_sample(
    class_sizes: Sequence[int], key: str = "review_id", seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that keeps the minority class and undersamples the others to roughly its size."""
    require_all_classes(class_sizes)
    fractions = F.lit([min(class_sizes) / size for size in class_sizes])
    return uniform(key, "balance", seed) < F.get(fractions, F.col("label"))


def undersample(
    rows: DataFrame, key: str = "review_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Undersample the majority class to roughly the minority size, using a filter to avoid a shuffle."""
    return rows.filter(in_balanced_sample(count_rows_per_class(rows), key, seed))


def mark_exact_balance(
    rows: DataFrame, key: str = "review_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one ``(key, label, kept)`` row per key, keeping the same number of keys for both labels.

    The majority class keeps the keys with the lowest seeded hashes.
    """
    keys = materialize(rows.select(key, "label").distinct())
    class_sizes = count_rows_per_class(keys)
    require_all_classes(class_sizes)
    is_majority = F.col("label") == class_sizes.index(max(class_sizes))
    sort_key = F.struct(
        ticket(key, "balance", seed).alias("ticket"), F.col(key).alias("key")
    )
    cutoff_hash, cutoff_key = _find_nth_smallest(
        keys.filter(is_majority).select(sort_key.alias("e")).select("e.*"),
        min(class_sizes),
    )
    cutoff = F.struct(
        F.lit(cutoff_hash).cast("long").alias("ticket"), F.lit(cutoff_key).alias("key")
    )
    return keys.withColumn("kept", ~is_majority | (sort_key <= cutoff))


def _find_nth_smallest(candidates: DataFrame, n: int) -> tuple:
    """Return the ``n``-th smallest ``(ticket, key)``, refining histograms iteratively to avoid a global sort."""
    for shift in range(RANDOM_BITS - HISTOGRAM_BITS, -HISTOGRAM_BITS, -HISTOGRAM_BITS):
        if n <= CUTOFF_CANDIDATES:
            break
        leading_bits = F.shiftright("ticket", max(shift, 0))
        for bucket, bucket_size in sorted(
            candidates.groupBy(leading_bits).count().collect()
        ):
            if n <= bucket_size:
                candidates = candidates.filter(leading_bits == bucket)
                break
            n -= bucket_size
    return tuple(candidates.orderBy("ticket", "key").take(n)[-1])
