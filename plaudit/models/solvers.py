"""Two MLlib-based solvers for the same objective: mean hinge loss plus an L2 penalty on standardized weights.

Both take ``(label, features, copies)`` rows and return the fitted model and its iteration count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame

from plaudit.models.linear import LinearModel

Solver = Callable[[DataFrame, float, int, float], tuple[LinearModel, int]]

# The sharpness parameter ``k`` in ``smoothed_hinge``.
HINGE_SHARPNESS = 100.0

# Must be finite because MLlib multiplies bounds by standard deviations, which can be 0.
_UNBOUNDED = 1e12


def linear_svc(
    examples: DataFrame, penalty: float, max_iter: int, tolerance: float
) -> tuple[LinearModel, int]:
    """Fit MLlib's ``LinearSVC``. Its non-smooth loss costs two passes per iteration and stalls it above the minimum."""
    model = LinearSVC(
        regParam=penalty, maxIter=max_iter, tol=tolerance, weightCol="copies"
    ).fit(examples)
    return (
        LinearModel(model.coefficients, model.intercept),
        model.summary().totalIterations,
    )


def smoothed_hinge(
    examples: DataFrame, penalty: float, max_iter: int, tolerance: float
) -> tuple[LinearModel, int]:
    """Fit the SVM with a smoothed hinge loss, which takes far fewer passes and converges closer to the minimum.

    The loss ``log(1 + exp(k * (1 - y * margin))) / k`` exceeds the hinge by at most ``log(2) / k`` (Zhang,
    Jin, Yang and Hauptmann, ICML 2003). It is equivalent to logistic regression on ``k`` times the margin,
    with ``y`` (the label as -1 or 1) as an extra feature whose coefficient is fixed at ``-k``.
    """
    k = HINGE_SHARPNESS
    with_signed_label = examples.selectExpr("*", "2 * label - 1 AS y")
    assembled = VectorAssembler(
        inputCols=["features", "y"], outputCol="extended"
    ).transform(with_signed_label)
    size = assembled.schema["extended"].metadata["ml_attr"]["num_attrs"]
    lower, upper = (
        Matrices.dense(1, size, [bound] * (size - 1) + [-k])
        for bound in (-_UNBOUNDED, _UNBOUNDED)
    )
    estimator = LogisticRegression(
        featuresCol="extended",
        weightCol="copies",
        regParam=penalty / k,
        maxIter=max_iter,
        tol=tolerance,
        lowerBoundsOnCoefficients=lower,
        upperBoundsOnCoefficients=upper,
    )
    # Clear the per-feature metadata that VectorAssembler adds, so it is not serialized with every task.
    model = estimator.fit(assembled.withMetadata("extended", {}))
    return (
        LinearModel(model.coefficients.toArray()[:-1] / k, model.intercept / k),
        model.summary.totalIterations,
    )


SOLVERS = {"linear-svc": linear_svc, "smoothed-hinge": smoothed_hinge}
