"""Two-level sketch aggregation, to avoid shuffling every partial sketch to a single task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return a salt key for the first-level merge. It is constant within a partition, so it adds no partial sketches."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
