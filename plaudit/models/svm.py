"""Training and tuning linear SVMs on rows with ``label`` and ``features``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plaudit.functions.metrics import weighted_f1
from plaudit.models.fitting import get_fit_partition_count, fit_in_parallel
from plaudit.models.linear import LinearModel
from plaudit.models.solvers import Solver, linear_svc
from plaudit.operators.sampling import fold_number, require_all_classes
from plaudit.session import materialize

DEFAULT_TOLERANCE = 1e-6


class SvmParams(NamedTuple):
    """SVM hyperparameters: the L2 penalty on standardized features and the iteration limit."""

    reg_param: float = 0.01
    max_iter: int = 100


@dataclass(frozen=True)
class Search:
    """Configuration for a cross-validated grid search over penalties and iteration limits."""

    reg_params: Sequence[float] = (0.01, 0.1)
    max_iters: Sequence[int] = (10, 100, 1000)
    n_folds: int = 3
    tolerance: float = DEFAULT_TOLERANCE
    solver: Solver = linear_svc


@dataclass(frozen=True)
class TunedSvm:
    """Grid search result: per-fold F1 for each candidate, the best parameters, and their model refitted on all folds."""

    fold_f1: dict[SvmParams, list[float]]
    best: SvmParams
    model: LinearModel


class _TrainingSet:
    """SVM training rows with statistics from ``_collect_label_stats``. ``copies`` is each row's frequency weight."""

    def __init__(self, examples: DataFrame, label_stats: Sequence[Row]):
        class_counts = [
            sum(row.copies for row in label_stats if row.label == label)
            for label in (0, 1)
        ]
        require_all_classes(class_counts)
        self.n_rows = sum(row.n_rows for row in label_stats)
        n_partitions = get_fit_partition_count(examples.sparkSession, self.n_rows)
        self._examples = examples.select("label", "features", "copies").coalesce(
            n_partitions
        )
        # MLlib's variance assumes reliability weights. Rescale the penalty to match frequency weights.
        n_examples = sum(class_counts)
        sum_squared_weights = sum(row.squares for row in label_stats)
        self._penalty_scale = (n_examples - sum_squared_weights / n_examples) / (
            n_examples - 1
        )

    def fit(
        self, params: SvmParams, tolerance: float, solver: Solver
    ) -> tuple[LinearModel, int]:
        return solver(
            self._examples,
            params.reg_param * self._penalty_scale,
            params.max_iter,
            tolerance,
        )


def _collect_label_stats(examples: DataFrame, *group_cols: str) -> list[Row]:
    agg_exprs = (
        "count(*) AS n_rows",
        "sum(copies) AS copies",
        "sum(pow(copies, 2)) AS squares",
    )
    return examples.groupBy(*group_cols, "label").agg(*map(F.expr, agg_exprs)).collect()


def train_svm(
    examples: DataFrame,
    params: SvmParams = SvmParams(),
    tolerance: float = DEFAULT_TOLERANCE,
    solver: Solver = linear_svc,
) -> LinearModel:
    """Fit a hinge-loss SVM with an intercept. Raises ``EmptyClassError`` if a label has no rows."""
    examples = _ensure_copies_column(examples)
    model, _ = _TrainingSet(examples, _collect_label_stats(examples)).fit(
        params, tolerance, solver
    )
    return model


def aggregate_duplicate_examples(examples: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate examples and count them in ``copies``. With very few features, any input shrinks to a small table."""
    return examples.groupBy(*group_cols, "label", "features").agg(
        F.count("*").alias("copies")
    )


def _ensure_copies_column(examples: DataFrame) -> DataFrame:
    return (
        examples
        if "copies" in examples.columns
        else examples.withColumn("copies", F.lit(1))
    )


def tune_svm(
    examples: DataFrame, search: Search = Search(), merge_equal: bool = False
) -> TunedSvm:
    """Cross-validate the parameter grid on folds assigned by ``review_id``, then refit the best model on all rows.

    Selects the highest mean weighted F1, breaking ties by the lower iteration limit, then the lower penalty.
    ``merge_equal`` applies ``aggregate_duplicate_examples`` first. Unlike MLlib's ``CrossValidator``, this keeps
    per-fold scores, runs the fits in parallel with the longest first, and reuses the results of converged fits.
    """
    folds = examples.select(
        fold_number(search.n_folds).alias("fold"), "label", "features"
    )
    folds = materialize(
        aggregate_duplicate_examples(folds, "fold")
        if merge_equal
        else _ensure_copies_column(folds)
    )
    label_stats = _collect_label_stats(folds, "fold")
    full_train_set = _TrainingSet(folds, label_stats)
    train_sets = [
        _TrainingSet(
            folds.filter(f"fold != {fold}"),
            [row for row in label_stats if row.fold != fold],
        )
        for fold in range(search.n_folds)
    ]
    converged: dict[tuple[float, int], tuple[int, float]] = {}

    def score_trial(trial: tuple[int, float, int]) -> float:
        max_iter, reg_param, fold = trial
        # Reuse the score of an earlier fit that converged within this iteration limit; refitting would not change it.
        n_iterations, f1 = converged.get((reg_param, fold), (max_iter + 1, 0.0))
        if n_iterations > max_iter:
            model, n_iterations = train_sets[fold].fit(
                SvmParams(reg_param, max_iter), search.tolerance, search.solver
            )
            f1 = (
                model.transform(folds.filter(f"fold = {fold}"))
                .agg(weighted_f1(2, "copies"))
                .first()[0]
                or 0.0
            )
            if n_iterations < max_iter:
                converged[reg_param, fold] = n_iterations, f1
        return f1

    trials = list(
        product(
            sorted(search.max_iters, reverse=True),
            search.reg_params,
            range(search.n_folds),
        )
    )
    scores = dict(
        zip(
            trials,
            fit_in_parallel(
                score_trial, trials, folds.sparkSession, train_sets[0].n_rows
            ),
        )
    )
    fold_f1 = {
        SvmParams(reg_param, max_iter): [
            scores[max_iter, reg_param, fold] for fold in range(search.n_folds)
        ]
        for reg_param, max_iter in product(search.reg_params, search.max_iters)
    }
    best_params = min(
        fold_f1,
        key=lambda params: (-fmean(fold_f1[params]), params.max_iter, params.reg_param),
    )
    model, _ = full_train_set.fit(best_params, search.tolerance, search.solver)
    return TunedSvm(fold_f1, best_params, model)
