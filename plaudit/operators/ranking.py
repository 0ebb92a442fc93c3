"""Compute ranks and running totals without shuffling a whole table or group into a single task."""

from __future__ import annotations

import itertools
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.session import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based ``rank_no``.

    Spark also applies the limit before the shuffle, so even a very large group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive cumulative sum column for each integer measure.

    Returns the DataFrame and the grand totals. A constant measure of 1 gives row numbers. ``order_by`` must
    have no ties. Rows are range-partitioned and materialized to pin the sampled partition boundaries.
    Each partition is then summed independently and offset by the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    by_partition = {subtotal["_range"]: subtotal for subtotal in subtotals.collect()}
    n_partitions = max(by_partition, default=0) + 1
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    totals, running_cols = {}, []
    for name, measure in measures.items():
        partition_sums = (
            by_partition[i][name] if i in by_partition else 0
            for i in range(n_partitions)
        )
        *offsets, totals[name] = itertools.accumulate(partition_sums, initial=0)
        offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<long>"), "_range")
        running_cols.append((offset + F.sum(measure).over(running_window)).alias(name))
    # The window's default hash partitioning would assign several ranges to some tasks and none to others.
    return (
        partitioned.repartitionById(n_partitions, "_range").select(
            *df.columns, *running_cols
        ),
        totals,
    )
