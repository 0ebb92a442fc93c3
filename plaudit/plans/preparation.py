"""Queries that prepare reviews for training: labelling, text cleaning, sampling and splitting."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions import text
from plaudit.functions.labels import binary_label, three_class_label
from plaudit.jobs.training import read_training_table, write_training_table
from plaudit.operators import sampling
from plaudit.operators.cleaning import prepare_training_reviews
from plaudit.plans.shared_sql import (
    EXPANDED_TEXT,
    IS_VALID_RATING,
    USABLE_CTE,
    build_tokens_cte,
)
from plaudit.session import scratch_path
from plaudit.sources.tables import read_repartitioned, read_stop_words, read_table

log = logging.getLogger(__name__)


def star_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each review's binary training label and three-class evaluation label from its star rating."""
    stars = F.col("stars")
    return read_table(spark, data_dir, "reviews").select(
        "review_id",
        "stars",
        binary_label(stars).alias("binary_label"),
        three_class_label(stars).alias("three_class_label"),
    )


STAR_LABELS_SQL = f"""
SELECT review_id, stars, if({IS_VALID_RATING}, if(stars <= 3, 0, 1), NULL) AS binary_label,
       if({IS_VALID_RATING}, if(stars <= 2, 0, if(stars <= 3.5, 1, 2)), NULL) AS three_class_label
FROM reviews
"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each review's text, expand contractions and replace runs of non-letters with a space."""
    return read_repartitioned(spark, data_dir, "reviews").select(
        "review_id", text.normalize_text("text").alias("normalized")
    )


NORMALIZE_TEXT_SQL = f"""
SELECT review_id, regexp_replace({EXPANDED_TEXT}, '[^a-z]+', ' ', 'g') AS normalized FROM reviews
"""


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into cleaned ``words``, then remove stop words to produce ``tokens``."""
    words = read_repartitioned(spark, data_dir, "reviews").select(
        "review_id", text.extract_clean_words("text").alias("words")
    )
    return words.withColumn(
        "tokens", text.remove_stop_words("words", read_stop_words(spark, data_dir))
    )


TOKENIZE_REVIEWS_SQL = (
    f"WITH {build_tokens_cte('reviews')} SELECT review_id, words, tokens FROM tokenized"
)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes of the two training classes and the sampling fractions needed to balance them."""
    return sampling.class_balance(
        prepare_training_reviews(read_table(spark, data_dir, "reviews"))
    )


CLASS_BALANCE_SQL = f"""
WITH {USABLE_CTE}
SELECT label, count(row_id) AS n_rows, row_number() OVER (ORDER BY n_rows, label) = 1 AS is_minority,
       min(n_rows) OVER () / nullif(n_rows, 0) AS keep_fraction
FROM (VALUES (0), (1)) AS both_labels(label) LEFT JOIN usable USING (label)
GROUP BY label
"""


def bernoulli_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic 10% sample of the reviews as ``kept``."""
    return read_table(spark, data_dir, "reviews").select(
        "review_id", sampling.in_sample(0.1).alias("kept")
    )


def undersample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the minority class and a similarly sized majority sample as ``kept``, and log the sampled counts."""
    examples = prepare_training_reviews(read_table(spark, data_dir, "reviews"))
    is_sampled = sampling.in_balanced_sample(sampling.count_rows_per_class(examples))
    log.info(
        "kept %d negative and %d positive reviews",
        *sampling.count_rows_per_class(examples.filter(is_sampled)),
    )
    return examples.select("review_id", "label", is_sampled.alias("kept"))


def undersample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag an equal number of distinct negative and positive reviews as ``kept``."""
    return sampling.mark_exact_balance(
        prepare_training_reviews(read_table(spark, data_dir, "reviews"))
    )


def assign_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each review to a split, and each training review to a cross-validation fold."""
    splits = sampling.assign_split(
        read_table(spark, data_dir, "reviews").select("review_id")
    )
    return splits.withColumn(
        "fold", F.when(F.col("split") == "train", sampling.fold_number())
    )


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, tokenize and split the valid reviews, write them to the training table, and return that table."""
    path = scratch_path(spark, "training-table")
    write_training_table(
        read_repartitioned(spark, data_dir, "reviews"),
        read_stop_words(spark, data_dir),
        path,
    )
    return read_training_table(spark, path).drop("text")
