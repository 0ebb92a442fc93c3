"""Classifier tuning experiment: fit features, balance classes, cross-validate, refit and evaluate."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.models.svm import Search, TunedSvm, tune_svm
from plaudit.models.text_features import FeatureSpec, ReviewTokenizer
from plaudit.operators.evaluation import ClassificationMetrics, compute_metrics_by_group
from plaudit.operators.sampling import (
    TRAIN_VALIDATION_TEST,
    assign_split,
    count_rows_per_class,
    in_balanced_sample,
    require_all_classes,
)
from plaudit.session import store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExperimentResult:
    """A tuned classifier and its ``(review_id, label, split, trained_on, margin, prediction)`` rows."""

    name: str
    featurizer: Transformer
    tuned: TunedSvm
    training_sizes: list[int]
    predictions: DataFrame

    def evaluate(self) -> dict[str, ClassificationMetrics]:
        """Compute and log the F1 score and confusion matrix for each held-out split."""
        return evaluate_held_out(self.name, self.predictions)

    def with_prediction(self, prepared: DataFrame, output_col: str) -> DataFrame:
        """Add the best model's predicted class to the prepared rows as ``output_col``."""
        predicted = self.tuned.model.transform(self.featurizer.transform(prepared))
        return predicted.select(
            *prepared.columns, F.col("prediction").alias(output_col)
        )


def split_examples(
    reviews: DataFrame,
    tokenizer: ReviewTokenizer,
    weights: Mapping[str, float] = TRAIN_VALIDATION_TEST,
) -> DataFrame:
    """Tokenize and split labelled reviews into the experiment input ``(review_id, label, tokens, split, text)``."""
    examples = assign_split(tokenizer.transform(reviews), weights=weights)
    return examples.select("review_id", "label", "tokens", "split", "text")


def run_experiment(
    examples: DataFrame, features: FeatureSpec, balance: bool, search: Search = Search()
) -> ExperimentResult:
    """Tune a linear SVM on the train split from ``split_examples`` and predict on all splits.

    Feature fitting and undersampling use only the train split, so the held-out splits keep their
    original class distribution. Raises ``EmptyClassError`` if a label has no training rows.
    """
    prepared = store(features.prepare(examples.drop("text")), "examples", ["split"])
    return run_prepared_experiment(prepared, features, balance, search)


def run_prepared_experiment(
    prepared: DataFrame, features: FeatureSpec, balance: bool, search: Search = Search()
) -> ExperimentResult:
    """Run the experiment on examples already prepared for ``features`` and cheap to re-read. See ``run_experiment``."""
    is_train = F.col("split") == "train"
    class_counts = count_rows_per_class(prepared.filter(is_train))
    require_all_classes(class_counts)
    featurizer = features.fit(prepared.filter(is_train))

    trained_on = is_train & in_balanced_sample(class_counts) if balance else is_train
    featurized = featurizer.transform(prepared).withColumn("trained_on", trained_on)
    if balance:
        class_counts = count_rows_per_class(featurized.filter("trained_on"))
    log.info(
        "%s: training on %d negative and %d positive reviews",
        features.name,
        *class_counts,
    )

    tuned = tune_svm(
        featurized.filter("trained_on"), search, merge_equal=features.repeats_vectors
    )
    log.info(
        "%s: the best setting is penalty %g with iteration limit %d",
        features.name,
        *tuned.best,
    )
    predictions = tuned.model.transform(featurized).select(
        "review_id", "label", "split", "trained_on", "margin", "prediction"
    )
    return ExperimentResult(features.name, featurizer, tuned, class_counts, predictions)


def evaluate_held_out(
    name: str, predictions: DataFrame, n_classes: int = 2
) -> dict[str, ClassificationMetrics]:
    """Compute and log classification metrics for every split except train."""
    metrics_by_split = compute_metrics_by_group(
        predictions.filter("split != 'train'"), "split", n_classes
    )
    for split, metrics in metrics_by_split.items():
        log.info(
            "%s: %s F1 %.4f, confusion matrix %s",
            name,
            split,
            metrics.f1,
            metrics.confusion,
        )
    return metrics_by_split
