"""Helpers for building small result DataFrames and for reading and writing CSV reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

METRICS_SCHEMA = "metric string, value double"


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few tuples, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_metrics_df(
    spark: SparkSession, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Create a DataFrame with one ``(metric, value)`` row per metric."""
    return create_small_df(spark, metrics.items(), METRICS_SCHEMA)


def write_report(report: DataFrame, path: str) -> None:
    """Write a small, fixed-size DataFrame as a single CSV file with a header. Fails if the path exists."""
    report.coalesce(1).write.csv(
        path,
        mode="errorifexists",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_report(
    spark: SparkSession, path: str, schema: str = METRICS_SCHEMA
) -> DataFrame:
    """Read a CSV written by ``write_report``. Empty fields are read as null, and ``""`` as the empty string."""
    return spark.read.csv(
        path, schema=schema, header=True, escape='"', multiLine=True, nullValue="\0"
    )
