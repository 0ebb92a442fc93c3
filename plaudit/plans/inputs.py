"""Input loaders shared by multiple queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.labels import (
    annotation_class,
    annotation_labels,
    three_class_label,
)
from plaudit.models.frozen import FrozenModel
from plaudit.operators.cleaning import (
    drop_incomplete,
    label_reviews,
    prepare_training_reviews,
    drop_null_text,
    with_tokens,
)
from plaudit.sources.tables import read_repartitioned, read_stop_words, read_table


def load_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews with no missing values and add ``tokens``."""
    return with_tokens(
        drop_incomplete(read_repartitioned(spark, data_dir, "reviews")),
        read_stop_words(spark, data_dir),
    )


def load_training_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews that are valid for training and add the binary ``label`` and ``tokens``."""
    examples = prepare_training_reviews(read_repartitioned(spark, data_dir, "reviews"))
    return with_tokens(examples, read_stop_words(spark, data_dir))


def load_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews with non-null text and score them with the frozen model in ``data_dir``."""
    return FrozenModel.load(spark, data_dir).score(
        drop_null_text(read_table(spark, data_dir, "reviews"))
    )


def load_scored_reviews_with_labels(
    spark: SparkSession,
    data_dir: str,
    label_fn: Callable[[Column], Column] = three_class_label,
) -> DataFrame:
    """Load reviews with text and a rating, add ``label``, and score them with the frozen model in ``data_dir``."""
    labelled = label_reviews(
        drop_null_text(read_table(spark, data_dir, "reviews")), label_fn
    )
    return FrozenModel.load(spark, data_dir).score(labelled)


def load_flattened_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external annotations, extract their labels into ``results``, and derive ``prediction`` from them."""
    annotations = read_table(spark, data_dir, "review_annotations")
    flattened = annotations.withColumn("results", annotation_labels(F.col("sentiment")))
    return flattened.withColumn("prediction", annotation_class(F.col("results")))
