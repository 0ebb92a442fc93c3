"""Pure Python reference implementations used to verify Spark results."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

from plaudit.functions.text import CONTRACTIONS


def clean_words(text: str) -> list[str]:
    text = text.lower()
    for suffix, expansion in CONTRACTIONS.items():
        text = text.replace(f"'{suffix}", f" {expansion}")
    return re.findall("[a-z]+", text)


def weighted_f1(pairs: Iterable[tuple[int, int]]) -> float:
    """Compute the weighted F1 score from ``(label, prediction)`` pairs."""
    confusion = Counter(pairs)
    score = 0.0
    for class_label in {label for label, _ in confusion}:
        support = sum(n for (label, _), n in confusion.items() if label == class_label)
        n_predicted = sum(
            n for (_, prediction), n in confusion.items() if prediction == class_label
        )
        score += (
            support * 2 * confusion[class_label, class_label] / (support + n_predicted)
        )
    return score / confusion.total()


def is_within_binomial_tolerance(count: int, trials: int, probability: float) -> bool:
    """Return whether a binomial count is within four standard deviations of its mean."""
    return abs(count - trials * probability) <= 4 * math.sqrt(
        trials * probability * (1 - probability)
    )
