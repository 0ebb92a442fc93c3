"""Profile a batch of reviews and businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators.profiling import PROFILE_SCHEMA, dataset_profile, raw_profile
from plaudit.sources.files import Location
from plaudit.sources.schemas import REVIEWS


def write_profile(reviews: DataFrame, businesses: DataFrame, output: str) -> None:
    """Write ``dataset_profile`` to a new Parquet table, with each file sorted by section and rank."""
    Location(reviews.sparkSession, output).require_absent()
    dataset_profile(reviews, businesses).sortWithinPartitions(
        "section", "rank_no"
    ).write.parquet(output)


def write_raw_profile(
    review_lines: DataFrame, business_lines: DataFrame, output: str
) -> None:
    """Write a profile of raw JSON lines with any schema, including which missing values cause reviews to be dropped."""
    Location(review_lines.sparkSession, output).require_absent()
    profile = raw_profile(review_lines, business_lines, REVIEWS.names)
    profile.sortWithinPartitions("section", "rank_no").write.parquet(output)


def read_profile(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile written by ``write_profile`` or ``write_raw_profile``."""
    return spark.read.schema(PROFILE_SCHEMA).parquet(path)
