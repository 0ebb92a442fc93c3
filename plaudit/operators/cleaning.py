"""Filter, label and tokenize reviews."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.labels import binary_label, is_valid_rating, three_class_label
from plaudit.functions.text import extract_clean_words, remove_stop_words


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN in any column, or in any column of ``subset`` if given."""
    return df.dropna(how="any", subset=subset)


def drop_null_text(reviews: DataFrame) -> DataFrame:
    """Drop reviews with null text, which cannot be scored. Empty strings are kept."""
    return reviews.filter("text IS NOT NULL")


def label_reviews(
    reviews: DataFrame, label_fn: Callable[[Column], Column] = three_class_label
) -> DataFrame:
    """Keep reviews with a valid star rating and derive ``label`` from it."""
    stars = F.col("stars")
    return reviews.filter(is_valid_rating(stars)).withColumn("label", label_fn(stars))


def prepare_training_reviews(
    reviews: DataFrame, label_fn: Callable[[Column], Column] = binary_label
) -> DataFrame:
    """Keep complete reviews with a valid star rating and add ``label``."""
    return label_reviews(drop_incomplete(reviews), label_fn)


def with_tokens(
    reviews: DataFrame, stop_words: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Clean and tokenize ``text`` into ``tokens``, removing stop words that are not in ``keep``."""
    tokenized = reviews.withColumn("tokens", extract_clean_words("text"))
    return tokenized.withColumn("tokens", remove_stop_words("tokens", stop_words, keep))
