"""Partition sizing and parallelism for iterative fits, which run one Spark job over the cached training rows per step."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from contextvars import ContextVar
from statistics import median_low

from pyspark.sql import SparkSession

from plaudit.session import Item, Result, run_in_parallel

# Smaller tasks are dominated by scheduling and aggregation overhead; larger ones are too expensive to retry.
MIN_ROWS_PER_TASK = 200_000
MAX_ROWS_PER_TASK = 2_000_000

# Up to this many tasks per core, a mostly idle final wave accounts for a large share of each step.
MAX_TASK_WAVES = 8

# A fit leaves cores idle while it aggregates one step and schedules the next. This many fits keep them busy.
CONCURRENT_FITS = 6

# Number of tasks, across all concurrent fits, needed to keep a core busy.
TASKS_PER_CORE = 2.5

# MLlib caches 12 bytes for each distinct term in a review.
CACHED_BYTES_PER_ROW = 400

_fit_parallelism = ContextVar("fits_at_a_time", default=1)


def get_fit_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for a fit on ``n_rows`` rows: one per core, within the limits above.

    Inside ``fit_in_parallel``, concurrent fits share the cores, so each gets fewer, larger partitions.
    """
    n_cores = spark.sparkContext.defaultParallelism
    n_waves = math.ceil(n_rows / (n_cores * MAX_ROWS_PER_TASK))
    if 1 < n_waves <= MAX_TASK_WAVES:
        return n_waves * n_cores
    tasks_per_fit = math.ceil(TASKS_PER_CORE * n_cores / _fit_parallelism.get())
    return max(
        1,
        min(n_cores, tasks_per_fit, n_rows // MIN_ROWS_PER_TASK),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )


def estimate_cacheable_rows(spark: SparkSession) -> int:
    """Estimate how many training rows fit in the executors' combined storage memory."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # The list includes the driver, which caches rows only in local mode.
    return (
        median_low(storage_bytes or [0])
        * max(1, len(storage_bytes) - 1)
        // CACHED_BYTES_PER_ROW
    )


def fit_in_parallel(
    fit: Callable[[Item], Result],
    items: Iterable[Item],
    spark: SparkSession,
    n_rows: int,
) -> list[Result]:
    """Run independent fits on up to ``n_rows`` rows each, with enough parallelism to saturate the cluster.

    Each fit caches its own copy of its rows and reads it at every step, so storage memory caps the parallelism.
    """
    items = list(items)
    target_parallelism = max(
        CONCURRENT_FITS,
        math.ceil(
            spark.sparkContext.defaultParallelism
            / get_fit_partition_count(spark, n_rows)
        ),
    )
    max_fits_in_memory = estimate_cacheable_rows(spark) // max(1, n_rows)
    parallelism = max(1, min(len(items), target_parallelism, max_fits_in_memory))

    def run_fit(item: Item) -> Result:
        _fit_parallelism.set(parallelism)
        return fit(item)

    return run_in_parallel(run_fit, items, spark, parallelism)
