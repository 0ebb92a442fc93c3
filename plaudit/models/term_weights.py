"""Apply a linear bag-of-words model supplied as a ``(term, weight)`` table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import expand_contractions
from plaudit.models.term_vectors import TermVectors
from plaudit.operators.joins import MAX_BROADCAST_BYTES


def predict_from_weights(
    reviews: DataFrame,
    term_weights: DataFrame,
    stop_words: DataFrame,
    intercept: float = 0.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``margin`` (intercept plus the sum of token weights) and ``prediction`` (1 if the margin is positive).

    Both are null for null text. Stop words are removed from the model rather than from every review.
    """

    def compute_margin(_: np.ndarray, weight_sums: np.ndarray) -> dict[str, np.ndarray]:
        return {"margin": weight_sums[:, 0] + intercept}

    weights = term_weights.join(
        stop_words.selectExpr("word AS term"), "term", "left_anti"
    )
    vectors = TermVectors(
        weights.selectExpr("term", "array(weight) AS vector"), max_broadcast_bytes
    )
    pooled = vectors.pool(
        reviews,
        expand_contractions(F.lower("text")),
        compute_margin,
        "margin double",
        "_pooled",
    )
    margin = F.col("_pooled.margin")
    return pooled.withColumns(
        {"margin": margin, "prediction": (margin > 0).cast("int")}
    ).drop("_pooled")
