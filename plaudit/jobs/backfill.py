"""Resumable backfill that scores the full review history into a table partitioned by month.

The table is plain Parquet with one ``month_start=<date>`` partition per month. Each partition is written to a
hidden directory, renamed into place and then marked complete in ``_finished``, so readers never see duplicates.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.dates import utc_month
from plaudit.models.frozen import FrozenModel
from plaudit.session import scratch_path, run_in_parallel
from plaudit.sources.files import Location
from plaudit.sources.reports import create_small_df

log = logging.getLogger(__name__)

SCORED_HISTORY_SCHEMA = (
    "review_id string, month_start date, sentiment string, confidence double"
)

MAX_CONCURRENT_MONTHS = 8

# Spark's directory name for a null partition value. Holds the reviews without ``posted_at``.
NULL_MONTH_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_PARTITION_PREFIX = "month_start="


def list_completed_months(spark: SparkSession, path: str) -> list[str]:
    """List the start dates of completed months, oldest first, with ``NULL_MONTH_PARTITION`` last if present."""
    return _list_month_partitions(Location(spark, f"{path}/_finished"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the partitions of all completed months."""
    empty_df = create_small_df(spark, [], SCORED_HISTORY_SCHEMA)
    partition_paths = [
        f"{path}/{_PARTITION_PREFIX}{month}"
        for month in list_completed_months(spark, path)
    ]
    reader = spark.read.schema(SCORED_HISTORY_SCHEMA).option("basePath", path)
    return (
        reader.parquet(*partition_paths).select(empty_df.columns)
        if partition_paths
        else empty_df
    )


def backfill(
    reviews: DataFrame,
    model: FrozenModel,
    path: str,
    max_concurrent_months: int = MAX_CONCURRENT_MONTHS,
    max_months: int | None = None,
) -> list[str]:
    """Score the pending months, oldest first, and return the months processed.

    The input is read once and staged by month in the shared directory. Each month is then scored and committed
    independently, so an interruption loses only the months in progress. ``max_months`` ends the run early, for
    example to fit a maintenance window.
    """
    spark = reviews.sparkSession
    month_col = F.coalesce(
        utc_month("posted_at").cast("string"), F.lit(NULL_MONTH_PARTITION)
    )
    unscored = reviews.filter(~month_col.isin(list_completed_months(spark, path)))
    staging_path = scratch_path(spark, "months")
    reviews_by_month = unscored.select(
        "review_id", "text", month_col.alias("month_start")
    ).hint("rebalance", "month_start")
    reviews_by_month.write.parquet(staging_path, partitionBy="month_start")

    def score_month(month: str) -> str:
        month_reviews = spark.read.schema("review_id string, text string").parquet(
            f"{staging_path}/{_PARTITION_PREFIX}{month}"
        )
        _commit_month(
            model.score(month_reviews)
            .select("review_id", "sentiment", "confidence")
            .hint("rebalance"),
            path,
            month,
        )
        log.info("finished month %s", month)
        return month

    return run_in_parallel(
        score_month,
        _list_month_partitions(Location(spark, staging_path))[:max_months],
        spark,
        max_concurrent_months,
    )


def _list_month_partitions(directory: Location) -> list[str]:
    return [
        name.removeprefix(_PARTITION_PREFIX)
        for name in directory.children()
        if name.startswith(_PARTITION_PREFIX)
    ]


def _commit_month(scored: DataFrame, path: str, month: str) -> None:
    spark = scored.sparkSession
    attempt_id = uuid.uuid4().hex
    temp_dir = Location(spark, f"{path}/_draft-{attempt_id}")
    target_dir = Location(spark, f"{path}/{_PARTITION_PREFIX}{month}")
    scored.write.parquet(temp_dir.path)
    if target_dir.exists():
        # A previous run stopped before marking this month complete. On an object store its rename may be partial.
        target_dir.rename(Location(spark, f"{path}/_abandoned-{attempt_id}"))
    temp_dir.rename(target_dir)
    Location(spark, f"{path}/_finished/{_PARTITION_PREFIX}{month}").create()
