"""Batch and streaming readers for JSON Lines or Parquet input files at a caller-supplied path."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plaudit.sources.schemas import BUSINESSES, REVIEWS, STRING, TIMESTAMP

log = logging.getLogger(__name__)

FILE_FORMATS = ("json", "parquet")

Schema = StructType | str


def read_records(
    spark: SparkSession, path: str, schema: Schema | None, file_format: str = "json"
) -> DataFrame:
    """Read records with the given schema. If it is ``None``, infer the schema, which requires a full scan.

    Timestamps without an offset are parsed as UTC. Missing values and type mismatches are read as null;
    the ingest jobs quarantine such lines instead.
    """
    reader = spark.read.format(file_format).option("timeZone", "UTC")
    if schema is None:
        return reader.load(path)
    if file_format == "json":
        return reader.schema(schema).load(path)
    source_df = reader.load(path)
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return source_df.select(
        *(
            _cast_field(source_df.schema, field).alias(field.name)
            for field in target_schema
        )
    )


def _cast_field(source_schema: StructType, field: StructField) -> Column:
    if field.name not in source_schema.names:
        return F.lit(None).cast(field.dataType)
    if (source_schema[field.name].dataType, field.dataType) == (STRING, TIMESTAMP):
        # Parse via JSON to force UTC; a plain cast would use the session time zone.
        return F.get(
            F.from_json(
                F.to_json(F.array(field.name)), "array<timestamp>", {"timeZone": "UTC"}
            ),
            0,
        )
    return F.col(field.name).try_cast(field.dataType)


def drop_all_null_columns(
    df: DataFrame, required_columns: Collection[str]
) -> DataFrame:
    """Drop columns that are entirely null, since they would make every record count as incomplete.

    Raises ``ValueError`` if any of them is in ``required_columns``. Short-circuits on the first complete record.
    """
    if not df.dropna().isEmpty():
        return df
    n_records, *non_null_counts = df.agg(
        F.count("*"), *map(F.count, df.columns)
    ).first()
    null_columns = [
        name
        for name, count in zip(df.columns, non_null_counts)
        if n_records and not count
    ]
    if missing_required := [name for name in null_columns if name in required_columns]:
        raise ValueError(
            f"no record has a value of the declared type for {', '.join(missing_required)}"
        )
    if null_columns:
        log.warning("ignoring %s, which no record has", ", ".join(null_columns))
    return df.drop(*null_columns)


def read_reviews(
    spark: SparkSession,
    path: str,
    schema: Schema | None = REVIEWS,
    file_format: str = "json",
) -> DataFrame:
    """Read review files; see ``read_records``."""
    return read_records(spark, path, schema, file_format)


def read_businesses(
    spark: SparkSession,
    path: str,
    schema: Schema | None = BUSINESSES,
    file_format: str = "json",
) -> DataFrame:
    """Read business files; see ``read_records``."""
    return read_records(spark, path, schema, file_format)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, so expensive downstream work uses every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unparsed lines as ``raw_line``, with a ``line_id`` that sorts by file path and position in the file."""
    line_id = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return spark.read.text(path).select(
        line_id.alias("line_id"), F.col("value").alias("raw_line")
    )


def stream_records(
    spark: SparkSession,
    path: str,
    schema: Schema,
    file_format: str = "json",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream records from files as they arrive in a directory or its subdirectories."""
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.options(timeZone="UTC", recursiveFileLookup=True).load(path)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream unparsed lines as ``raw_line`` from files as they arrive in a directory or its subdirectories."""
    return stream_records(spark, path, "value string", "text", files_per_batch).toDF(
        "raw_line"
    )
