"""Queries that compute vocabulary and term statistics from review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plaudit.operators import terms
from plaudit.plans.inputs import load_tokenized_reviews, load_training_reviews
from plaudit.plans.shared_sql import (
    COMPLETE_CTE,
    POSTED_DAY,
    RAW_WORDS,
    USABLE_CTE,
    build_tokens_cte,
)
from plaudit.sources.tables import read_repartitioned, read_table


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all terms by descending frequency, so the first ``k`` form a vocabulary of size ``k``."""
    return terms.ranked_vocabulary(load_tokenized_reviews(spark, data_dir))


FIT_VOCABULARY_SQL = f"""
WITH {COMPLETE_CTE}, {build_tokens_cte("complete")}
SELECT term, row_number() OVER by_frequency - 1 AS term_index, occurrences, doc_freq,
       sum(occurrences) OVER by_frequency / sum(occurrences) OVER () AS coverage
FROM (SELECT term, count(*) AS occurrences, count(DISTINCT row_id) AS doc_freq FROM uses GROUP BY term)
WINDOW by_frequency AS (ORDER BY occurrences DESC, term)
"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that account for at least 0.1% of all occurrences, without counting rare terms."""
    return terms.approx_frequent_terms(load_tokenized_reviews(spark, data_dir))


def polar_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's smoothed odds ratio between positive and negative reviews."""
    return terms.polar_terms(load_training_reviews(spark, data_dir))


POLAR_TERMS_SQL = f"""
WITH {USABLE_CTE}, {build_tokens_cte("usable")}
SELECT term, n_positive, n_negative,
       ((n_positive + 1) / (positives - n_positive + 1)) / ((n_negative + 1) / (negatives - n_negative + 1))
           AS odds_ratio
FROM (
    SELECT term, count(DISTINCT row_id) FILTER (label = 1) AS n_positive,
           count(DISTINCT row_id) FILTER (label = 0) AS n_negative
    FROM uses GROUP BY term
), (SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives FROM usable)
"""


def business_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF in each business's negative reviews."""
    return terms.complaint_terms(load_training_reviews(spark, data_dir))


BUSINESS_COMPLAINT_TERMS_SQL = f"""
WITH {USABLE_CTE}, {build_tokens_cte("usable")},
weights AS (
    SELECT term, ln(((SELECT count(*) FROM usable) + 1) / (count(DISTINCT row_id) + 1)) AS idf
    FROM uses GROUP BY term
),
scores AS (
    SELECT business_id, term, count(*) AS occurrences, count(*) * idf AS score
    FROM uses JOIN weights USING (term) WHERE label = 0 GROUP BY business_id, term, idf
)
SELECT business_id,
       CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, term) AS INTEGER) AS rank_no,
       term, occurrences, score
FROM scores QUALIFY rank_no <= 5
"""


def encoder_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frozen encoder's out-of-vocabulary words, with counts and first- and last-seen dates."""
    return terms.out_of_vocabulary_words(
        read_repartitioned(spark, data_dir, "reviews"),
        read_table(spark, data_dir, "word_vectors"),
    )


ENCODER_UNKNOWN_WORDS_SQL = f"""
SELECT word, count(*) AS occurrences, count(DISTINCT row_id) AS n_reviews,
       min({POSTED_DAY}) AS first_day, max({POSTED_DAY}) AS last_day
FROM (
    SELECT row_id, posted_at, unnest({RAW_WORDS}) AS word
    FROM (SELECT *, row_number() OVER () AS row_id FROM reviews)
)
WHERE word NOT IN (SELECT term FROM word_vectors) GROUP BY word
"""
