"""Queries that extract term count and TF-IDF features from reviews."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from plaudit.jobs.training import save_tfidf_features
from plaudit.operators import features
from plaudit.operators.cleaning import drop_null_text
from plaudit.operators.joins import deduplicate_by_key
from plaudit.operators.terms import top_terms
from plaudit.plans.inputs import load_tokenized_reviews
from plaudit.plans.shared_sql import COMPLETE_CTE, HASHED_CTE, build_tokens_cte
from plaudit.session import materialize, scratch_path
from plaudit.sources.tables import read_repartitioned, read_stop_words

_HASHED_COMPLETE_CTE = f"{COMPLETE_CTE}, {build_tokens_cte('complete')}, {HASHED_CTE}"

_IDF_CTE = """
weights AS (
    SELECT bucket, count(DISTINCT row_id) AS doc_freq,
           ln(((SELECT count(*) FROM complete) + 1) / (doc_freq + 1)) AS idf
    FROM (SELECT CAST(range AS INTEGER) AS bucket FROM range(10000)) LEFT JOIN hashed USING (bucket)
    GROUP BY bucket
)"""


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete review's count vector over the two most frequent terms in the corpus."""
    tokenized = materialize(
        load_tokenized_reviews(spark, data_dir).select("review_id", "tokens")
    )
    vocabulary = top_terms(tokenized, features.DEFAULT_VOCABULARY_SIZE)
    return features.count_vectors(tokenized, vocabulary).select("review_id", "counts")


COUNT_VECTORS_SQL = f"""
WITH {COMPLETE_CTE}, {build_tokens_cte("complete")},
ranked AS (SELECT term, count(*) AS n FROM uses GROUP BY term)
SELECT review_id, [CAST(len(list_filter(tokens, lambda t: t = v)) AS INTEGER) FOR v IN vocabulary] AS counts
FROM tokenized, (SELECT coalesce(list(term ORDER BY n DESC, term)[:2], []) AS vocabulary FROM ranked)
"""


def hashed_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete review's non-empty hash buckets in ascending order, with their token counts."""
    return features.hashed_tf(load_tokenized_reviews(spark, data_dir)).select(
        "review_id",
        features.sparse_indices("term_counts").alias("buckets"),
        features.sparse_values("term_counts").cast("array<int>").alias("counts"),
    )


HASHED_TERM_FREQUENCIES_SQL = f"""
WITH {_HASHED_COMPLETE_CTE},
vectors AS (
    SELECT row_id, list(bucket ORDER BY bucket) AS buckets, list(n ORDER BY bucket) AS counts
    FROM (SELECT row_id, bucket, CAST(count(*) AS INTEGER) AS n FROM hashed GROUP BY ALL) GROUP BY row_id
)
SELECT review_id, coalesce(buckets, []) AS buckets, coalesce(counts, []) AS counts
FROM complete LEFT JOIN vectors USING (row_id)
"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of every hash bucket over the complete reviews."""
    return features.bucket_idf(
        features.hashed_tf(load_tokenized_reviews(spark, data_dir))
    )


IDF_WEIGHTS_SQL = f"WITH {_HASHED_COMPLETE_CTE}, {_IDF_CTE} SELECT * FROM weights"


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete review's hashed TF-IDF vector, with one row per entry."""
    return features.tfidf_entries(load_tokenized_reviews(spark, data_dir), "review_id")


TFIDF_VECTORS_SQL = f"""
WITH {_HASHED_COMPLETE_CTE}, {_IDF_CTE}
SELECT review_id, bucket, count(*) / count(DISTINCT row_id) * idf AS weight
FROM hashed JOIN weights USING (bucket) GROUP BY review_id, bucket, idf
"""


def apply_saved_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a TF-IDF model on the reviews, then reload it and return each review edit's vector entries."""
    path = scratch_path(spark, "tfidf")
    save_tfidf_features(
        read_repartitioned(spark, data_dir, "reviews"),
        read_stop_words(spark, data_dir),
        path,
    )
    edits = deduplicate_by_key(
        drop_null_text(read_repartitioned(spark, data_dir, "review_edits")).select(
            "edit_id", "text"
        ),
        "edit_id",
    )
    return features.explode_sparse_vector(
        PipelineModel.load(path).transform(edits), "edit_id", "features", "weight"
    )


APPLY_SAVED_TFIDF_SQL = f"""
WITH {COMPLETE_CTE},
texts AS (SELECT row_id, text FROM complete UNION ALL BY NAME SELECT DISTINCT edit_id, text FROM review_edits),
{build_tokens_cte("texts")}, {HASHED_CTE}, {_IDF_CTE}
SELECT edit_id, bucket, count(*) * idf AS weight
FROM hashed JOIN weights USING (bucket) WHERE edit_id IS NOT NULL GROUP BY edit_id, bucket, idf
"""


def hash_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct term count and most frequent term for each non-empty hash bucket."""
    return features.hash_collisions(load_tokenized_reviews(spark, data_dir))


HASH_COLLISION_REPORT_SQL = f"""
WITH {_HASHED_COMPLETE_CTE}
SELECT bucket, count(*) AS n_terms, CAST(sum(n) AS BIGINT) AS occurrences,
       first(term ORDER BY n DESC, term) AS top_term, max(n) / sum(n) AS top_share
FROM (SELECT bucket, term, count(*) AS n FROM hashed GROUP BY ALL) GROUP BY bucket
"""
