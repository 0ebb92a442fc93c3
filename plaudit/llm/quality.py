"""Classify document quality with kernel ridge regression on text statistics, using random Fourier features.

Random features (Rahimi and Recht 2007) approximate a Gaussian kernel with a dot product of fixed-length
vectors. Fitting then only needs the normal equations, which are aggregated per partition. Training uses all
labelled documents in three passes over their statistics and collects only fixed-size aggregates to the driver.
Scores are calibrated on leave-one-out predictions, which have a closed form for ridge regression.

Scores depend only on the text, and null is treated as empty. Labels are ignored if they are not 0 or 1, have
a null id or match no document. Multiple labels for the same id are averaged. If the training data has only one
class, every text gets that class's score. With no training data, every text scores 0.5 and is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.draws import DEFAULT_SEED
from plaudit.llm.kernels.isotonic import Calibration
from plaudit.llm.kernels.text_statistics import N_STATISTICS, text_statistics
from plaudit.llm.relations import join_dimension, prefilter
from plaudit.llm.text_udf import map_texts
from plaudit.session import store

KEEP_THRESHOLD = 0.5

# Floor the standard deviation so that a statistic that is nearly constant in training cannot inflate distances.
_MIN_STDDEV = 0.05
_SCORE_STEP = 0.005
_SCORE_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel, plus 1 for the intercept."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        length_scales: np.ndarray,
        n_frequencies: int,
        seed: int,
    ) -> FourierFeatures:
        directions = np.random.default_rng(seed).standard_normal(
            (len(centre), n_frequencies)
        )
        return cls(centre, directions / length_scales[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier, a few kilobytes in size."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Calibration

    def score(self, text: Column | str = "text") -> Column:
        """Return the predicted probability that the text has label 1."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(self.features(text_statistics(texts)) @ self.weights)
            )

        return map_texts(predict_proba, "double", text)

    def keep_good(
        self, docs: DataFrame, min_score: float = KEEP_THRESHOLD
    ) -> DataFrame:
        """Filter ``docs`` to the rows that score at least ``min_score``."""
        return docs.filter(self.score() >= min_score)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 6.0,
    penalty: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit on all documents with a ``(doc_id, quality)`` row in ``labels``. ``bandwidth`` is in standard deviations."""
    examples = _examples(docs, labels)
    mean, stddev = _compute_moments(examples)
    features = FourierFeatures.draw(
        mean, bandwidth * np.maximum(stddev, _MIN_STDDEV), n_frequencies, seed
    )
    gram, moment = _normal_equations(examples, features)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock after a process forks, as PySpark does.
    gram_inverse = np.linalg.pinv(
        gram + penalty * np.eye(features.size), hermitian=True
    )
    weights = gram_inverse @ moment
    return QualityModel(
        features, weights, _calibrate(examples, features, weights, gram_inverse)
    )


def _examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    labels = store(
        valid_labels.groupBy("doc_id").agg(F.avg("quality").alias("label")), "labels"
    )

    def compute_statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * N_STATISTICS
        return pa.ListArray.from_arrays(offsets, text_statistics(texts).ravel())

    labelled = prefilter(docs.select("doc_id", "text"), labels, "doc_id")
    doc_stats = labelled.select(
        "doc_id", map_texts(compute_statistics, "array<double>").alias("statistics")
    )
    return store(
        join_dimension(doc_stats, labels, "doc_id").select("statistics", "label"),
        "examples",
    )


def _compute_moments(examples: DataFrame) -> np.ndarray:
    stat_cols = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    agg_exprs = (
        F.zeroifnull(agg_func(col))
        for agg_func in (F.avg, F.stddev_pop)
        for col in stat_cols
    )
    return np.reshape(examples.agg(*agg_exprs).first(), (2, N_STATISTICS))


def _iter_design_matrices(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        yield features(
            np.asarray(batch["statistics"].flatten()).reshape(-1, N_STATISTICS)
        ), np.asarray(batch["label"])


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` by aggregating the upper triangle of the symmetric matrix ``[Z y]'[Z y]``."""
    size = features.size + 1

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = map(np.column_stack, _iter_design_matrices(batches, features))
        triangle = np.triu(
            sum((block.T @ block for block in blocks), np.zeros((size, size)))
        )
        flat_indices = np.flatnonzero(triangle)
        yield pa.record_batch(
            [flat_indices, triangle.flat[flat_indices]], ["cell", "value"]
        )

    partial_sums = examples.mapInArrow(aggregate_partition, "cell long, value double")
    flat_indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    triangle = np.bincount(
        flat_indices.to_numpy(), values.to_numpy(), size * size
    ).reshape(size, size)
    augmented_gram = triangle + np.triu(triangle, 1).T
    return augmented_gram[:-1, :-1], augmented_gram[:-1, -1]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> Calibration:
    def score_leave_one_out(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for design_matrix, labels in _iter_design_matrices(batches, features):
            leverage = np.einsum(
                "ij,ij->i", design_matrix @ gram_inverse, design_matrix
            )
            scores = np.clip(
                (design_matrix @ weights - leverage * labels) / (1 - leverage),
                *_SCORE_RANGE,
            )
            yield pa.record_batch(
                [np.rint(scores / _SCORE_STEP).astype(np.int64), labels],
                ["step", "label"],
            )

    scored = examples.mapInArrow(score_leave_one_out, "step long, label double")
    histogram = sorted(
        scored.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    )
    bins, n_positive, n_total = np.reshape(histogram, (-1, 3)).T
    return Calibration.fit(bins * _SCORE_STEP, n_positive, n_total)
