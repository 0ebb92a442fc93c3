"""Join a large, skewed fact table (one key may hold a third of the rows) to a dimension with unique keys."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StringType, StructField

from plaudit.session import materialize

MAX_BROADCAST_BYTES = 64 << 20

# Tables with at most this many rows are collected without a separate pass to measure their size.
SKEW_SAMPLE_ROWS = 10_000

# Number of most frequent keys to salt. Any other key holds less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 256

_WORD_BYTES = 8


def measure_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's uncompressed size. Spark's own estimate is based on compressed file size."""
    row_bytes = sum(map(_field_bytes, df.schema), F.lit(_WORD_BYTES))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        payload_bytes = F.lit(0)
    elif isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        payload_bytes = F.array_size(field.name) * _WORD_BYTES
    else:
        payload_bytes = F.octet_length(F.col(field.name).cast(StringType()))
    return F.coalesce(payload_bytes.cast("long"), F.lit(0)) + _WORD_BYTES


def collect_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> pa.Table | None:
    """Collect ``df`` as an Arrow table, or return ``None`` if it exceeds ``max_bytes``."""
    sample = df.limit(SKEW_SAMPLE_ROWS + 1).toArrow()
    if sample.nbytes > max_bytes:
        return None
    if sample.num_rows <= SKEW_SAMPLE_ROWS:
        return sample
    return df.toArrow() if measure_bytes(df) <= max_bytes else None


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left or anti join, broadcasting the dimension if it is small enough and salting otherwise.

    Measuring the dimension's size scans it, so materialize it first if it is expensive to compute.
    """
    if measure_bytes(dimension) <= max_broadcast_bytes:
        return facts.join(F.broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, how)


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting null and the most frequent keys to spread them over all shuffle partitions.

    The salt is the fact row's source partition ID. Unlike a column hash, it also distributes identical
    rows, and unlike a random salt, it is stable across task retries.
    """
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    has_key = F.col(key).isNotNull()
    most_frequent = (
        facts.filter(has_key)
        .groupBy(key)
        .count()
        .orderBy(F.desc("count"), key)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(
        materialize(most_frequent.select(key, F.lit(n_partitions).alias("_salts")))
    )
    n_salts = F.coalesce("_salts", F.when(has_key, 1).otherwise(n_partitions))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_salts")

    salted_facts = add_salt(facts, F.spark_partition_id() % n_salts)
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [key, "_salt"], how
    ).drop("_salt")


def null_safe_semi_join(
    df: DataFrame, keys: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``, using null-safe equality.

    If ``keys`` is small enough to broadcast, ``df`` is filtered without a shuffle.
    """
    join_condition = F.expr(
        " AND ".join(f"stored.`{name}` <=> wanted.`{name}`" for name in keys.columns)
    )
    hinted_keys = (
        F.broadcast(keys)
        if measure_bytes(keys) <= max_broadcast_bytes
        else keys.distinct().hint("merge")
    )
    return df.alias("stored").join(
        hinted_keys.alias("wanted"), join_condition, "left_semi"
    )


def deduplicate_by_key(
    df: DataFrame, key: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Keep one row per key. If the duplicate keys are few enough to broadcast, only their rows are shuffled.

    Keys must be non-null. ``df`` is scanned several times, so it should be a stored table.
    """
    duplicate_keys = materialize(
        df.groupBy(key).count().filter("count > 1").select(key)
    )
    if measure_bytes(duplicate_keys) > max_broadcast_bytes:
        return df.dropDuplicates([key])
    unique_rows, duplicate_rows = (
        df.join(F.broadcast(duplicate_keys), key, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.dropDuplicates([key]))
