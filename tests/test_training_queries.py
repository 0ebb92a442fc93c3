"""Test the training queries on about 5,000 reviews, checking held-out metrics and objective values."""

from collections import Counter
from functools import partial
from statistics import fmean

import numpy as np
import pytest

from plaudit.jobs.training import train_and_report
from plaudit.models.experiments import run_experiment
from plaudit.models.svm import Search
from plaudit.operators.sampling import EmptyClassError
from plaudit.plans import preparation, training
from plaudit.plans.shared_sql import (
    HASHED_CTE,
    POSTED_DAY,
    USABLE_CTE,
    build_embeddings_cte,
    build_scores_cte,
    build_tokens_cte,
)
from tests.brute_force import is_within_binomial_tolerance, weighted_f1
from tests.comparison import run_sql
from tests.made_up import review, write_data_folder


@pytest.fixture(scope="module")
def usable(medium_dir):
    sql = f"""
        WITH {USABLE_CTE}, {build_tokens_cte("usable")}
        SELECT review_id, label, tokens, year({POSTED_DAY}) AS year FROM tokenized
    """
    return run_sql(sql, medium_dir).to_pylist()


@pytest.fixture
def short_search(monkeypatch):
    """Lower the grid search iteration limits, because the defaults run thousands of Spark jobs per search."""
    monkeypatch.setattr(
        training,
        "run_experiment",
        partial(run_experiment, search=Search(max_iters=[5, 10])),
    )
    monkeypatch.setattr(
        training.jobs,
        "train_and_report",
        partial(train_and_report, search=Search(max_iters=[5, 10])),
    )


def collect_validated_predictions(predictions_df, usable_reviews):
    rows = predictions_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (row["review_id"], row["label"]) for row in usable_reviews
    )
    assert all(row.prediction == (row.margin > 0) for row in rows)
    return rows


def compute_test_f1(rows):
    return weighted_f1(
        (row.label, row.prediction) for row in rows if row.split == "test"
    )


def compute_f1_from_counts(tp, fp, fn, tn):
    return weighted_f1([(1, 1)] * tp + [(0, 1)] * fp + [(1, 0)] * fn + [(0, 0)] * tn)


def test_training_table_contains_all_usable_reviews(spark, medium_dir, usable):
    rows = preparation.prepare_training_table(spark, medium_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        tuple(row.values())[:3] for row in usable
    )
    splits = dict(preparation.assign_split(spark, medium_dir).drop("fold").collect())
    assert all(row.split == splits[row.review_id] for row in rows)


def test_count_experiment_margins_are_linear_in_top_two_term_counts(
    spark, medium_dir, usable, short_search
):
    rows = collect_validated_predictions(
        training.count_svm_experiment(spark, medium_dir), usable
    )
    tokens_by_id = {row["review_id"]: row["tokens"] for row in usable}
    train_rows = [row for row in rows if row.split == "train"]
    top_terms = Counter(
        token for row in train_rows for token in tokens_by_id[row.review_id]
    ).most_common(2)

    design_matrix = np.array(
        [
            [1, *(tokens_by_id[row.review_id].count(term) for term, _ in top_terms)]
            for row in rows
        ]
    )
    margins = np.array([row.margin for row in rows])
    assert design_matrix @ np.linalg.lstsq(design_matrix, margins)[0] == pytest.approx(
        margins
    )
    assert (
        fmean(row.label == row.prediction for row in train_rows)
        >= fmean(row.label for row in train_rows) - 0.05
    )


def test_tfidf_experiment_balances_only_the_train_split(
    spark, medium_dir, usable, short_search, caplog
):
    with caplog.at_level("INFO", "plaudit"):
        rows = collect_validated_predictions(
            training.tfidf_svm_experiment(spark, medium_dir), usable
        )
    train_counts = Counter(row.label for row in rows if row.split == "train")
    sampled_counts = Counter((row.split, row.label) for row in rows if row.trained_on)

    assert (
        sampled_counts.keys() == {("train", 0), ("train", 1)}
        and sampled_counts["train", 0] == train_counts[0]
    )
    assert is_within_binomial_tolerance(
        sampled_counts["train", 1], train_counts[1], train_counts[0] / train_counts[1]
    )
    assert compute_test_f1(rows) >= 0.7
    assert (
        f"training on {train_counts[0]} negative and {sampled_counts['train', 1]} positive"
        in caplog.text
    )
    assert (
        f"test F1 {compute_test_f1(rows):.4f}" in caplog.text
        and "validation F1" in caplog.text
    )


def test_grid_search_marks_highest_mean_f1_as_best(spark, medium_dir, short_search):
    rows = training.svm_grid_search(spark, medium_dir).collect()
    (best_row,) = [row for row in rows if row.is_best]
    assert {row[:2] for row in rows} == {(0.01, 5), (0.01, 10), (0.1, 5), (0.1, 10)}
    assert all(
        len(row.fold_f1) == 3 and row.mean_f1 == fmean(row.fold_f1) for row in rows
    )
    assert best_row.mean_f1 == max(row.mean_f1 for row in rows) >= 0.7


def test_svm_coefficients_are_near_optimal(spark, medium_dir):
    sql = f"""
        WITH {USABLE_CTE}, {build_tokens_cte("usable")}, {HASHED_CTE}
        SELECT 2 * usable.label - 1 AS y, list(bucket) FILTER (bucket IS NOT NULL) AS buckets
        FROM usable LEFT JOIN hashed USING (row_id) GROUP BY row_id, y
    """
    table = run_sql(sql, medium_dir)
    y = table["y"].to_numpy()
    counts = np.array(
        [
            np.bincount(np.array(row or [], int), minlength=10_000)
            for row in table["buckets"].to_pylist()
        ]
    )
    active_mask = counts.any(axis=0)
    x = counts[:, active_mask] * np.log(
        (len(y) + 1) / (np.count_nonzero(counts[:, active_mask], axis=0) + 1)
    )
    feature_std = x.std(axis=0, ddof=1)

    intercept, *weights = (
        row.weight
        for row in sorted(training.svm_fit_coefficients(spark, medium_dir).collect())
    )
    weights = np.array(weights)
    hinge_loss = np.maximum(0, 1 - y * (x @ weights[active_mask] + intercept)).mean()
    objective = hinge_loss + 0.005 * np.sum((weights[active_mask] * feature_std) ** 2)
    assert not weights[~active_mask].any()
    assert (
        0
        <= objective
        - svm_lower_bound((x - x.mean(axis=0)) / feature_std, y, penalty=0.01)
        < 0.01
    )


def svm_lower_bound(x, y, penalty):
    """Return the SVM dual objective at a feasible point, which is a lower bound on the primal objective."""
    signed_x = np.ascontiguousarray(
        np.column_stack([x, np.full(len(y), 10)]) * y[:, None]
    )
    squared_norms = (signed_x**2).sum(axis=1)
    scale = penalty * len(y)
    duals, scaled_weights = np.zeros(len(y)), np.zeros(signed_x.shape[1])
    for i in np.random.default_rng(0).integers(len(y), size=60 * len(y)):
        step = (
            min(
                max(
                    duals[i]
                    + (scale - signed_x[i] @ scaled_weights) / squared_norms[i],
                    0,
                ),
                1,
            )
            - duals[i]
        )
        if step:
            duals[i] += step
            scaled_weights += step * signed_x[i]
    dual_sums = {label: duals[y == label].sum() for label in (-1, 1)}
    duals *= [min(dual_sums.values()) / dual_sums[label] for label in y]
    return duals.mean() - penalty / 2 * np.sum((duals * y @ x / scale) ** 2)


def test_retrained_sentiment_head_is_near_optimal(spark, medium_dir):
    table = run_sql(
        f"WITH {USABLE_CTE}, {build_embeddings_cte('usable')} SELECT label, embedding FROM embedded",
        medium_dir,
    )
    y = table["label"].to_numpy()
    x = np.array([[1, *embedding] for embedding in table["embedding"].to_pylist()])
    optimal_weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ optimal_weights))
        optimal_weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (p - y))

    def log_loss(weights):
        return np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))

    fitted_weights = [
        row.weight
        for row in sorted(training.retrain_sentiment_head(spark, medium_dir).collect())
    ]
    assert log_loss(np.array(fitted_weights)) == pytest.approx(
        log_loss(optimal_weights), abs=1e-4
    )


def test_saved_model_classifies_review_edits(spark, medium_dir):
    edits = run_sql(
        "SELECT DISTINCT edit_id, stars FROM review_edits WHERE text IS NOT NULL",
        medium_dir,
    ).to_pylist()
    rows = training.saved_model_predictions(spark, medium_dir).collect()
    assert sorted(row.edit_id for row in rows) == sorted(
        edit["edit_id"] for edit in edits
    )
    labels = {
        edit["edit_id"]: int(edit["stars"] > 3)
        for edit in edits
        if 1 <= (edit["stars"] or 0) <= 5
    }
    assert (
        weighted_f1(
            (labels[row.edit_id], row.prediction)
            for row in rows
            if row.edit_id in labels
        )
        >= 0.68
    )


def test_negation_aware_svm_meets_f1_threshold(spark, medium_dir, usable):
    assert (
        compute_test_f1(
            collect_validated_predictions(
                training.negation_aware_svm(spark, medium_dir), usable
            )
        )
        >= 0.7
    )


def test_negation_flips_margin_sign(spark, tmp_path):
    # These four texts are not linearly separable on unigram features, whether or not "not" is included.
    stars_by_text = {"good": 5.0, "not good": 1.0, "bad": 1.0, "not bad": 5.0}
    reviews = [
        review(f"{text} {i}", text, stars=stars_by_text[text])
        for text in stars_by_text
        for i in range(15)
    ]
    rows = training.negation_aware_svm(
        spark, write_data_folder(tmp_path, reviews=reviews)
    ).collect()
    assert len(rows) == len(reviews) and all(
        (row.margin > 0) == (row.label == 1) for row in rows
    )


def test_heldout_predictions_align_with_review_text(spark, medium_dir, short_search):
    rows = training.heldout_predictions_job(spark, medium_dir).collect()
    expected = run_sql(
        f"WITH {USABLE_CTE} SELECT review_id, text, label FROM usable", medium_dir
    ).to_pylist()
    assert Counter((row.review_id, row.text, row.label) for row in rows) == Counter(
        tuple(e.values()) for e in expected
    )
    assert all(
        (prediction is None) == (row.split == "train")
        for row in rows
        for prediction in row[-2:]
    )
    heldout_rows = [row for row in rows if row.split != "train"]
    count_f1, tfidf_f1 = (
        weighted_f1((row.label, row[col_index]) for row in heldout_rows)
        for col_index in (-2, -1)
    )
    assert tfidf_f1 >= 0.7 and tfidf_f1 > count_f1


def test_trained_and_frozen_models_are_evaluated_on_same_rows(
    spark, medium_dir, empty_dir
):
    frozen, trained = sorted(
        training.trained_vs_frozen_job(spark, medium_dir).collect()
    )
    sql = f"WITH {USABLE_CTE}, {build_scores_cte('usable')} SELECT label, probability > 0.5 FROM scored"
    confusion = Counter(
        tuple(row.values()) for row in run_sql(sql, medium_dir).to_pylist()
    )
    assert frozen[3:7] == (
        confusion[1, True],
        confusion[0, True],
        confusion[1, False],
        confusion[0, False],
    )
    assert (
        trained[1:3]
        == frozen[1:3]
        == (trained.tp + trained.fn, trained.fp + trained.tn)
    )
    assert (
        trained.tp + trained.tn - trained.only_right
        == frozen.tp + frozen.tn - frozen.only_right
    )
    assert (
        0.7 <= trained.f1_score < 0.95
    ), "on its own training rows the model would be nearly perfect"
    with pytest.raises(EmptyClassError):
        training.trained_vs_frozen_job(spark, empty_dir)


def test_three_class_svm_predicts_argmax_and_meets_f1_threshold(
    spark, medium_dir, usable
):
    rows = training.three_class_svm(spark, medium_dir).collect()
    assert len(rows) == len(usable) and {row.label for row in rows} == {0, 1, 2}
    assert all(
        len(row.margins) == 3 and row.prediction == np.argmax(row.margins)
        for row in rows
    )
    assert compute_test_f1(rows) >= 0.65


def test_high_dimensional_features_outperform_two_term_baseline(spark, medium_dir):
    rows = training.feature_comparison(spark, medium_dir).collect()
    baseline_f1 = [row.f1_score for row in rows if row.features == "count_2"]
    high_dim_f1 = [
        row.f1_score for row in rows if row.features in ("count_10000", "tfidf_10000")
    ]
    assert (len(baseline_f1), len(high_dim_f1)) == (2, 4) and min(high_dim_f1) > max(
        *baseline_f1, 0.7
    )
    assert len({(row.tp + row.fn, row.fp + row.tn) for row in rows}) == 1
    assert all(
        row.f1_score == pytest.approx(compute_f1_from_counts(*row[2:6])) for row in rows
    )


def test_learning_curve_reports_sample_sizes_and_f1(spark, medium_dir, usable):
    *sampled_runs, full_run = sorted(
        training.learning_curve(spark, medium_dir).collect()
    )
    assert (
        full_run.train_pct == 100
        and full_run.n_train + full_run.n_test == len(usable)
        and full_run.test_f1 >= 0.7
    )
    assert [row.train_pct for row in sampled_runs] == [10, 25, 50]
    for row in sampled_runs:
        assert is_within_binomial_tolerance(
            row.n_train, full_run.n_train, row.train_pct / 100
        )
        assert row.n_test == full_run.n_test and row.train_f1 > row.test_f1 >= 0.65


def test_out_of_time_validation_trains_on_earlier_years_only(spark, medium_dir, usable):
    year_label_counts = Counter((row["year"], row["label"]) for row in usable)
    rows = sorted(training.out_of_time_validation(spark, medium_dir).collect())
    assert [row.test_year for row in rows] == sorted(
        {year for year, _ in year_label_counts}
    )[1:]
    for test_year, n_train, n_positive, n_negative, tp, tn, f1 in rows:
        assert n_train == sum(
            n for (year, _), n in year_label_counts.items() if year < test_year
        )
        assert (n_positive, n_negative) == (
            year_label_counts[test_year, 1],
            year_label_counts[test_year, 0],
        )
        assert (
            f1
            == pytest.approx(
                compute_f1_from_counts(tp, n_negative - tn, n_positive - tp, tn)
            )
            and f1 >= 0.7
        )
