"""Readers for a data directory that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from plaudit.sources.files import Location
from plaudit.sources.schemas import TABLES

# Stop words and classifier heads are small config tables; exceeding this limit indicates the wrong input.
MAX_CONFIG_ROWS = 100_000

# Spark assigns at least 4 MiB to each scan task, but much less compressed text is enough to justify a task.
MIN_SCAN_TASK_BYTES = 4 << 20
MIN_TEXT_TASK_BYTES = 512 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``schemas.TABLES`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for tokenizing or parsing, repartitioning it if the scan would leave cores idle.

    Inputs larger than a few MiB per core are never shuffled here.
    """
    df = read_table(spark, data_dir, name)
    n_bytes = Location(spark, table_path(data_dir, name)).size()
    target_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // MIN_TEXT_TASK_BYTES
    )
    scan_partitions = n_bytes // MIN_SCAN_TASK_BYTES + 1
    return (
        df.repartition(target_partitions)
        if target_partitions >= 2 * scan_partitions
        else df
    )


def collect_config_table(df: DataFrame, description: str) -> list[Row]:
    """Collect a config table to the driver. Raise ``ValueError`` if it exceeds ``MAX_CONFIG_ROWS``."""
    rows = df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"expected at most {MAX_CONFIG_ROWS} {description}")
    return rows


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted stop words from the data directory."""
    return sorted(
        row.word
        for row in collect_config_table(
            read_table(spark, data_dir, "stop_words"), "stop words"
        )
    )
