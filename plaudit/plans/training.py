"""Queries that train classifiers. They have no reference SQL, so tests validate them on held-out data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession

from plaudit.functions.dates import utc_year
from plaudit.functions.labels import SENTIMENTS, binary_label, three_class_label
from plaudit.jobs import training as jobs
from plaudit.models import studies
from plaudit.models.experiments import evaluate_held_out, run_experiment, split_examples
from plaudit.models.frozen import FrozenModel
from plaudit.models.solvers import smoothed_hinge
from plaudit.models.svm import SvmParams, train_svm
from plaudit.models.text_features import CountFeatures, ReviewTokenizer, TfidfFeatures
from plaudit.operators.cleaning import prepare_training_reviews
from plaudit.operators.sampling import TRAIN_TEST, TRAIN_VALIDATION_TEST
from plaudit.plans.inputs import load_training_reviews
from plaudit.session import materialize, scratch_path
from plaudit.sources.reports import create_small_df
from plaudit.sources.tables import read_repartitioned, read_stop_words, read_table


def _examples(
    spark: SparkSession,
    data_dir: str,
    splits: Mapping[str, float],
    label: Callable[[Column], Column] = binary_label,
    keep: Iterable[str] = (),
    pairs: bool = False,
) -> DataFrame:
    labeled_reviews = prepare_training_reviews(
        read_repartitioned(spark, data_dir, "reviews"), label
    )
    return split_examples(
        labeled_reviews,
        ReviewTokenizer(read_stop_words(spark, data_dir), keep, pairs),
        splits,
    ).drop("text")


def count_svm_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune an SVM on counts of two terms without class balancing, and return predictions for all splits."""
    experiment = run_experiment(
        _examples(spark, data_dir, TRAIN_VALIDATION_TEST),
        CountFeatures(),
        balance=False,
    )
    experiment.evaluate()
    return experiment.predictions.drop("trained_on")


def tfidf_svm_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune an SVM on hashed TF-IDF features with undersampling, and return predictions for all splits."""
    experiment = run_experiment(
        _examples(spark, data_dir, TRAIN_VALIDATION_TEST), TfidfFeatures(), balance=True
    )
    experiment.evaluate()
    return experiment.predictions


def heldout_predictions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid review with its split, plus both tuned classifiers' predictions for held-out rows."""
    table_path = scratch_path(spark, "training-table")
    output_path = scratch_path(spark, "classifiers")
    jobs.write_training_table(
        read_repartitioned(spark, data_dir, "reviews"),
        read_stop_words(spark, data_dir),
        table_path,
    )
    examples = jobs.read_training_table(spark, table_path)
    jobs.train_and_report(
        examples, jobs.load_training_tokenizer(table_path), output_path
    )
    train_examples = examples.filter(studies.TRAIN).drop("tokens")
    return jobs.read_predictions(spark, output_path).unionByName(
        train_examples, allowMissingColumns=True
    )


def trained_vs_frozen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a trained classifier with the frozen model on the same held-out reviews."""
    scored = FrozenModel.load(spark, data_dir).score(
        load_training_reviews(spark, data_dir)
    )
    examples = scored.selectExpr(
        "review_id", "label", "tokens", "CAST(probability > 0.5 AS int) AS frozen"
    )
    return studies.compare_with_frozen(examples)


def svm_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF classifier's cross-validated F1 for each hyperparameter combination, flagging the best."""
    train_examples = _examples(spark, data_dir, TRAIN_VALIDATION_TEST).filter(
        studies.TRAIN
    )
    cv_result = run_experiment(train_examples, TfidfFeatures(), balance=True).tuned
    rows = [
        (*params, scores, fmean(scores), params == cv_result.best)
        for params, scores in cv_result.fold_f1.items()
    ]
    schema = "reg_param double, max_iter int, fold_f1 array<double>, mean_f1 double, is_best boolean"
    return create_small_df(spark, rows, schema)


def svm_fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one SVM on all valid reviews and return each hash bucket's weight; bucket -1 holds the intercept.

    Training runs to convergence because the weights themselves are the output.
    """
    tfidf = TfidfFeatures()
    prepared = materialize(
        tfidf.prepare(load_training_reviews(spark, data_dir).select("label", "tokens"))
    )
    examples = tfidf.fit(prepared).transform(prepared)
    model = train_svm(
        examples, SvmParams(max_iter=1000), tolerance=5e-4, solver=smoothed_hinge
    )
    return create_small_df(
        spark,
        enumerate([model.intercept, *model.weights], start=-1),
        "bucket int, weight double",
    )


def saved_model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the TF-IDF classifier, then classify each edited text with the saved model."""
    model_path = scratch_path(spark, "classifier")
    jobs.save_classifier(
        read_repartitioned(spark, data_dir, "reviews"),
        read_stop_words(spark, data_dir),
        model_path,
    )
    predictions = jobs.classify_with_saved_model(
        read_repartitioned(spark, data_dir, "review_edits"), model_path
    )
    return predictions.select("edit_id", "review_id", "margin", "prediction").distinct()


def negation_aware_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from an SVM that keeps ``not`` and adds bigrams to distinguish ``not good`` from ``good``."""
    predictions = studies.train_and_predict(
        _examples(spark, data_dir, TRAIN_TEST, keep=["not"], pairs=True)
    )
    evaluate_held_out("negation-aware", predictions)
    return predictions.select("review_id", "label", "split", "margin", "prediction")


def three_class_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions from a one-vs-rest SVM trained on the same three classes as the frozen model predicts."""
    predictions = studies.train_one_vs_rest(
        _examples(spark, data_dir, TRAIN_TEST, three_class_label), len(SENTIMENTS)
    )
    evaluate_held_out("three classes", predictions, len(SENTIMENTS))
    return predictions.select("review_id", "label", "split", "margins", "prediction")


def feature_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set results that isolate the effects of vocabulary size, term weighting and class balancing."""
    return studies.compare_features(_examples(spark, data_dir, TRAIN_TEST))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF classifier's F1 at increasing training set sizes."""
    return studies.learning_curve(_examples(spark, data_dir, TRAIN_TEST))


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a classifier trained on earlier years against each subsequent year."""
    examples = load_training_reviews(spark, data_dir).select(
        utc_year("posted_at").alias("year"), "label", "tokens"
    )
    return studies.validate_out_of_time(examples)


def retrain_sentiment_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a new linear head on the frozen embeddings, and return its weights; dimension -1 holds the bias."""
    reviews = read_table(spark, data_dir, "reviews")
    word_vectors = read_table(spark, data_dir, "word_vectors")
    head = jobs.retrain_head(reviews, word_vectors, scratch_path(spark, "head"))
    weights = [head.bias, *head.weights.tolist()]
    return create_small_df(
        spark, enumerate(weights, start=-1), "dimension_no int, weight double"
    )
