"""Tests for model fitting concurrency and partition counts."""

from threading import Barrier, get_ident
from time import sleep

from plaudit.models.fitting import (
    MAX_ROWS_PER_TASK,
    MIN_ROWS_PER_TASK,
    estimate_cacheable_rows,
    get_fit_partition_count,
    fit_in_parallel,
)


def test_large_fits_run_concurrently_when_memory_allows(spark):
    start_barrier = Barrier(4, timeout=20)
    assert sorted(
        fit_in_parallel(lambda _: start_barrier.wait(), range(4), spark, 1_000_000)
    ) == [0, 1, 2, 3]


def test_fits_run_sequentially_to_avoid_cache_eviction(spark):
    def fit(_):
        sleep(0.2)
        return get_ident()

    for n_rows in (
        estimate_cacheable_rows(spark) * 2 // 3,
        estimate_cacheable_rows(spark) * 5,
    ):
        assert len(set(fit_in_parallel(fit, range(3), spark, n_rows))) == 1


def test_concurrent_fits_share_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    n_rows = 12 * MIN_ROWS_PER_TASK
    assert (
        fit_in_parallel(
            lambda _: get_fit_partition_count(spark, n_rows), range(6), spark, 1_000
        )
        == [5] * 6
    )
    assert get_fit_partition_count(spark, n_rows) == 12


def test_large_fit_partition_count_rounds_up_to_multiple_of_cores(spark):
    n_cores = spark.sparkContext.defaultParallelism
    assert (
        get_fit_partition_count(spark, n_cores * MAX_ROWS_PER_TASK + 1) == 2 * n_cores
    )
