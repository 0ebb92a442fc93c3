"""Classification metrics as aggregate expressions over the ``label`` and ``prediction`` columns.

They use only sums, so they are partially aggregated before the shuffle and work in any ``agg``:
global, grouped or streaming. ``weight`` names a column holding the number of reviews that each row
represents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.functions.labels import SENTIMENTS


def accuracy(weight: str | None = None) -> Column:
    """Return the fraction of correct predictions, or null for empty input."""
    return F.expr(
        f"try_divide({_count_if_sql('label = prediction', weight)}, {_count_if_sql('true', weight)})"
    )


def weighted_f1(n_classes: int = len(SENTIMENTS), weight: str | None = None) -> Column:
    """Return the mean per-class F1 score, weighted by support, or null for empty input."""
    terms = []
    for class_index in range(n_classes):
        support = _count_if_sql(f"label = {class_index}", weight)
        n_predicted = _count_if_sql(f"prediction = {class_index}", weight)
        true_positives = _count_if_sql(
            f"label = {class_index} AND prediction = {class_index}", weight
        )
        terms.append(
            f"2 * {true_positives} / greatest({support} + {n_predicted}, 1) * {support}"
        )
    return F.expr(f"try_divide({' + '.join(terms)}, {_count_if_sql('true', weight)})")


def binary_confusion_counts() -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` counts, with label 1 as the positive class."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    return [
        F.expr(_count_if_sql(f"label = {label} AND prediction = {prediction}")).alias(
            name
        )
        for name, (label, prediction) in cells.items()
    ]


def sentiment_count_columns() -> list[Column]:
    """Return the ``negative``, ``neutral`` and ``positive`` counts of the ``sentiment`` column."""
    return [
        F.expr(_count_if_sql(f"sentiment = '{name}'")).alias(name)
        for name in SENTIMENTS
    ]


def _count_if_sql(condition: str, weight: str | None = None) -> str:
    return (
        f"count_if({condition})"
        if weight is None
        else f"sum(if({condition}, `{weight}`, 0))"
    )
