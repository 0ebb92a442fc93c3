"""Derive sentiment classes from star ratings and model output.

``label`` is always the ground truth derived from the star rating, ``sentiment`` is the predicted class
name and ``prediction`` is its class index.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names, ordered by class index.
SENTIMENTS = ("negative", "neutral", "positive")
NEGATIVE, NEUTRAL, POSITIVE = range(len(SENTIMENTS))
POLARITIES = ("positive", "negative")

# Minimum probability for a positive or negative prediction; below it a review is neutral.
DEFAULT_THRESHOLD = 0.7


def is_valid_rating(stars: Column) -> Column:
    """Return whether the rating is in [1, 5]. NaN is invalid because Spark orders it above every number."""
    return stars.between(1, 5)


def binary_label(stars: Column, negative_max: float = 3.0) -> Column:
    """Return the training label: 0 up to ``negative_max`` stars, 1 above, or null for an invalid rating."""
    return F.when(is_valid_rating(stars), (stars > negative_max).cast("int"))


def three_class_label(
    stars: Column, negative_max: float = 2.0, neutral_max: float = 3.5
) -> Column:
    """Return the class index for a star rating, or null for an invalid rating."""
    class_index = (
        F.when(stars <= negative_max, NEGATIVE)
        .when(stars <= neutral_max, NEUTRAL)
        .otherwise(POSITIVE)
    )
    return F.when(is_valid_rating(stars), class_index)


def decode_sentiment(class_index: Column) -> Column:
    """Return the class name for a class index."""
    return F.get(F.lit(list(SENTIMENTS)), class_index)


def encode_sentiment(sentiment: Column) -> Column:
    """Return the class index for a class name, or null for any other string."""
    return annotation_class(F.array(sentiment))


def thresholded_class(
    is_positive: Column, confidence: Column, threshold: Column | float
) -> Column:
    """Return the more likely polarity's class index, or ``NEUTRAL`` if its probability is below the threshold."""
    polarity = F.when(is_positive, POSITIVE).otherwise(NEGATIVE)
    return F.when(confidence >= threshold, polarity).when(
        confidence.isNotNull(), NEUTRAL
    )


def annotation_labels(annotations: Column) -> Column:
    """Extract the ``result`` field from each annotation struct, preserving order."""
    return annotations.getField("result")


def has_result(results: Column, sentiment: str) -> Column:
    """Return whether an annotator's results contain this exact class name. Never returns null."""
    return F.array_contains(results, sentiment).eqNullSafe(True)


def annotation_class(results: Column) -> Column:
    """Return the index of the most negative class in an annotator's results, or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.array_contains(results, name), class_index)
            for class_index, name in enumerate(SENTIMENTS)
        )
    )
