"""Inference with a frozen model: a word vector table as the encoder, followed by a classifier head.

A text's embedding is the mean vector of its in-vocabulary words, or zeros if it has none. The raw text
is used: contractions are not expanded and stop words are not removed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.functions.labels import (
    DEFAULT_THRESHOLD,
    decode_sentiment,
    thresholded_class,
)
from plaudit.models.batches import LinearHead, mean_vectors
from plaudit.models.heads import HEAD_READERS
from plaudit.models.term_vectors import TermVectors
from plaudit.operators.joins import MAX_BROADCAST_BYTES
from plaudit.sources.tables import read_table

# Maps a matrix with one embedding per row to each row's log-odds of positive versus negative.
Head = Callable[[np.ndarray], np.ndarray]


def embed(
    reviews: DataFrame,
    word_vectors: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``n_known`` (the in-vocabulary word count) and ``embedding``. Both are null for null text."""

    def finalize(n_known: np.ndarray, vector_sums: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "n_known": n_known.astype(np.int32),
            "embedding": mean_vectors(n_known, vector_sums),
        }

    pooled = TermVectors(word_vectors, max_broadcast_bytes).pool(
        reviews,
        F.col("text"),
        finalize,
        "n_known int, embedding array<double>",
        "_pooled",
    )
    return pooled.select("*", "_pooled.*").drop("_pooled")


def classify_sentiment(
    df: DataFrame, log_odds: Column, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``probability`` (of the positive class), ``confidence``, ``prediction`` and ``sentiment``.

    Confidence is the probability of the more likely class. Rows with confidence below ``threshold`` are neutral.
    """
    probabilities = df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
    confidence = F.expr("greatest(probability, 1 - probability)")
    prediction = thresholded_class(F.expr("probability > 0.5"), confidence, threshold)
    return probabilities.withColumns(
        {
            "confidence": confidence,
            "prediction": prediction,
            "sentiment": decode_sentiment(prediction),
        }
    )


class FrozenModel:
    """An encoder and a classifier head, loaded once and reusable across batch and streaming DataFrames."""

    def __init__(
        self,
        word_vectors: DataFrame,
        head: Head,
        threshold: float = DEFAULT_THRESHOLD,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        if isinstance(head, LinearHead):
            # Mean pooling commutes with a linear head, so each word vector can be projected to a scalar first.
            word_vectors = _project_vectors(word_vectors, head.weights)
            head = LinearHead(np.ones(1), head.bias)
        self._vectors = TermVectors(word_vectors, max_broadcast_bytes)
        self._head = head
        self.threshold = threshold

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        head_table: str = "sentiment_head",
        head_dir: str | None = None,
        threshold: float = DEFAULT_THRESHOLD,
    ) -> FrozenModel:
        """Load ``word_vectors`` and one of the ``HEAD_READERS`` tables, reading the head from ``head_dir`` if set."""
        head = HEAD_READERS[head_table](
            read_table(spark, head_dir or model_dir, head_table)
        )
        return cls(read_table(spark, model_dir, "word_vectors"), head, threshold)

    def score(self, reviews: DataFrame) -> DataFrame:
        """Score ``text`` and add the ``classify_sentiment`` columns, which are all null for null text.

        Filter the reviews first: Spark does not push later filters down past the model.
        """
        head = self._head

        def finalize(
            n_known: np.ndarray, vector_sums: np.ndarray
        ) -> dict[str, np.ndarray]:
            return {
                "log_odds": np.asarray(
                    head(mean_vectors(n_known, vector_sums)), dtype=np.float64
                )
            }

        pooled = self._vectors.pool(
            reviews, F.col("text"), finalize, "log_odds double", "_pooled"
        )
        return classify_sentiment(
            pooled, F.col("_pooled.log_odds"), self.threshold
        ).drop("_pooled")


def _project_vectors(word_vectors: DataFrame, weights: np.ndarray) -> DataFrame:
    literals = ", ".join(f"{weight!r}D" for weight in weights.tolist())
    dot = f"aggregate(zip_with(vector, array({literals}), (v, w) -> v * w), 0D, (total, x) -> total + x)"
    size_error = "raise_error('the head and the word vectors differ in length')"
    return word_vectors.selectExpr(
        "term",
        f"array(if(size(vector) = {len(weights)}, {dot}, {size_error})) AS vector",
    )
