"""Build count and TF-IDF vectors from tokenized reviews and explode them into rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.joins import deduplicate_by_key
from plaudit.operators.terms import term_occurrences
from plaudit.session import materialize, store

DEFAULT_VOCABULARY_SIZE = 2
DEFAULT_BUCKETS = 10_000

# Sentinel bucket appended to every row, so its document frequency equals the row count.
_ALL_ROWS_SENTINEL = -1


def count_vectors(df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add ``counts``, a dense array with the count of each vocabulary term in ``tokens``."""
    if not vocabulary:
        return df.withColumn("counts", F.array().cast("array<int>"))
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), inputCol="tokens", outputCol="counts"
    )
    return vectorizer.transform(df).withColumn(
        "counts", vector_to_array(F.col("counts")).cast("array<int>")
    )


def term_hasher(n_buckets: int = DEFAULT_BUCKETS) -> HashingTF:
    """Create the stage that counts ``tokens`` per MurmurHash3 bucket into the sparse vector ``term_counts``."""
    return HashingTF(inputCol="tokens", outputCol="term_counts", numFeatures=n_buckets)


def hashed_tf(df: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Replace ``tokens`` with the sparse vector ``term_counts``. Counts of colliding terms are summed."""
    return term_hasher(n_buckets).transform(df).drop("tokens")


def sparse_indices(vector: str) -> Column:
    """Return a sparse vector's indices in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def sparse_values(vector: str) -> Column:
    """Return a sparse vector's values in the same order as ``sparse_indices``."""
    return F.unwrap_udt(vector)["values"]


def explode_sparse_vector(
    df: DataFrame, key: str, vector: str, value_name: str
) -> DataFrame:
    """Explode a sparse vector into one ``(key, bucket, value)`` row per entry."""
    arrays = df.select(
        key,
        sparse_indices(vector).alias("bucket"),
        sparse_values(vector).alias(value_name),
    )
    return arrays.select(key, F.inline(F.arrays_zip("bucket", value_name)))


def bucket_idf(hashed: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Return ``(bucket, doc_freq, idf)`` for all buckets, even unused ones. Rows without tokens count as documents."""
    doc_buckets = hashed.select(
        F.explode(F.array_append(sparse_indices("term_counts"), _ALL_ROWS_SENTINEL)),
        F.lit(1),
    )
    all_buckets = hashed.sparkSession.range(
        _ALL_ROWS_SENTINEL, n_buckets, numPartitions=1
    ).selectExpr("CAST(id AS int)", "0")
    occurrences = doc_buckets.union(all_buckets).toDF("bucket", "n_rows")
    doc_freqs = materialize(
        occurrences.groupBy("bucket").agg(F.sum("n_rows").alias("doc_freq"))
    )
    ((_, n_rows),) = doc_freqs.filter(F.col("bucket") == _ALL_ROWS_SENTINEL).collect()
    idf = F.log((n_rows + 1) / (F.col("doc_freq") + 1))
    return doc_freqs.filter(F.col("bucket") != _ALL_ROWS_SENTINEL).withColumn(
        "idf", idf
    )


def tfidf_entries(
    df: DataFrame, key: str, n_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return TF-IDF weights as ``(key, bucket, weight)``. Rows with the same key must have the same ``tokens``.

    Duplicate rows all count towards the IDF, but their entries are emitted only once.
    """
    hashed = store(hashed_tf(df.select(key, "tokens"), n_buckets), "term-counts")
    counts = explode_sparse_vector(
        deduplicate_by_key(hashed, key), key, "term_counts", "n_tokens"
    )
    idf_by_bucket = bucket_idf(hashed, n_buckets)
    return counts.join(F.broadcast(idf_by_bucket), "bucket").selectExpr(
        key, "bucket", "n_tokens * idf AS weight"
    )


def hash_collisions(df: DataFrame, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Return ``(bucket, n_terms, occurrences, top_term, top_share)`` per non-empty bucket, hashing each term once."""
    terms = hashed_tf(
        term_occurrences(df).withColumn("tokens", F.array("term")), n_buckets
    )
    return terms.groupBy(sparse_indices("term_counts")[0].alias("bucket")).agg(
        F.count("*").alias("n_terms"),
        F.sum("occurrences").alias("occurrences"),
        F.expr("min_by(term, struct(-occurrences, term)) AS top_term"),
        F.expr("max(occurrences) / sum(occurrences) AS top_share"),
    )
