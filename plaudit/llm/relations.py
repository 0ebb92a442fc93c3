"""DataFrame helpers shared by several operators. All use built-in expressions and tolerate skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.joins import lookup_join

# Tables that grow with the corpus are broadcast only up to this measured size.
MAX_BROADCAST_BYTES = 16 << 20

# Maximum rows in the ``prefilter`` bitmap table. Each holds an index and a 64-bit word, for 16 MiB in total.
_BITMAP_WORDS = 1 << 20


def text_bytes(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def fingerprint(content: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 hash of ``content``."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def join_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table with unique keys. Broadcast it if small; otherwise shuffle and salt hot keys."""
    return lookup_join(fact_df, dimension_df, key, MAX_BROADCAST_BYTES, how)


def prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows whose key is not in ``keys_df``, without shuffling them, to speed up a subsequent join.

    The keys are hashed into a bounded bitmap (a single-hash Bloom filter), so there are no false negatives.
    The false positive rate is 1 in 70 with a million keys, 50% with 46 million, and nearly 100% with billions.
    """
    common_type = df.select(key).union(keys_df.select(key)).schema[key].dataType
    key_hash = F.xxhash64(F.col(key).cast(common_type))
    word_index = F.shiftright(key_hash, 6).bitwiseAND(_BITMAP_WORDS - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(F.broadcast(bitmap_df), "_word")
    return joined_df.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def join_one_per_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``df`` by ``key`` and join it to ``keys_df``, a materialized table with unique keys.

    Duplicates are dropped before the only shuffle, whose partitioning the join then reuses.
    """
    # A materialized struct's fields are all nullable. Leaving this cast to the join would add a second shuffle.
    df = df.withColumn(key, F.col(key).cast(keys_df.schema[key].dataType))
    return df.dropDuplicates([key]).join(keys_df.hint("merge"), key)
