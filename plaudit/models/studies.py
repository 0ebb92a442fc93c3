"""Classifier evaluation studies that train SVMs with fixed hyperparameters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.metrics import binary_confusion_counts, weighted_f1
from plaudit.models.fitting import fit_in_parallel
from plaudit.models.linear import LinearModel
from plaudit.models.svm import aggregate_duplicate_examples, train_svm
from plaudit.models.text_features import CountFeatures, FeatureSpec, TfidfFeatures
from plaudit.operators.sampling import (
    count_rows_per_class,
    fold_number,
    in_balanced_sample,
    in_sample,
    require_all_classes,
)
from plaudit.session import materialize, store
from plaudit.sources.reports import create_small_df

TRAIN, TEST = "split = 'train'", "split = 'test'"

COMPARED_FEATURES = (CountFeatures(2), CountFeatures(10_000), TfidfFeatures(10_000))


def _featurize(
    examples: DataFrame, features: FeatureSpec, n_classes: int = 2
) -> tuple[DataFrame, list[int]]:
    """Fit ``features`` on the train split and return all featurized examples and the train class counts."""
    prepared = materialize(features.prepare(examples))
    class_counts = count_rows_per_class(prepared.filter(TRAIN), n_classes)
    require_all_classes(class_counts)
    return features.fit(prepared.filter(TRAIN)).transform(prepared), class_counts


def train_and_predict(
    examples: DataFrame, features: FeatureSpec = TfidfFeatures()
) -> DataFrame:
    """Fit one SVM on the train split, and add ``margin`` and ``prediction`` to all examples."""
    featurized, _ = _featurize(examples, features)
    return train_svm(featurized.filter(TRAIN)).transform(featurized)


def train_one_vs_rest(
    examples: DataFrame, n_classes: int, features: FeatureSpec = TfidfFeatures()
) -> DataFrame:
    """Fit one SVM per label on the train split, and add ``margins`` and their argmax as ``prediction``.

    MLlib's ``OneVsRest`` does the same, but predicts with a row-at-a-time Python UDF.
    """
    featurized, class_counts = _featurize(examples, features, n_classes)

    def fit_binary_model(label: int) -> LinearModel:
        return train_svm(
            featurized.filter(TRAIN).withColumn(
                "label", F.expr(f"CAST(label = {label} AS int)")
            )
        )

    models = fit_in_parallel(
        fit_binary_model, range(n_classes), examples.sparkSession, sum(class_counts)
    )
    scored = featurized.withColumn(
        "margins", F.array(*(model.margin() for model in models))
    )
    return scored.withColumn(
        "prediction",
        F.expr("CAST(array_position(margins, array_max(margins)) - 1 AS int)"),
    )


def compare_features(
    examples: DataFrame, candidates: Sequence[FeatureSpec] = COMPARED_FEATURES
) -> DataFrame:
    """Compute test metrics for each feature spec, with and without undersampling the train split."""
    tokenized = materialize(examples)
    class_counts = count_rows_per_class(tokenized.filter(TRAIN))
    undersample_filter = in_balanced_sample(class_counts)

    def featurize(features: FeatureSpec) -> DataFrame:
        prepared = features.prepare(tokenized)
        vectors = features.fit(prepared.filter(TRAIN)).transform(prepared)
        return materialize(vectors.select("review_id", "label", "split", "features"))

    featurized = dict(
        zip(
            candidates,
            fit_in_parallel(
                featurize, candidates, examples.sparkSession, sum(class_counts)
            ),
        )
    )

    def evaluate_trial(trial: tuple[FeatureSpec, bool]) -> tuple:
        features, balanced = trial
        train = featurized[features].filter(TRAIN)
        train = train.filter(undersample_filter) if balanced else train
        train = (
            materialize(aggregate_duplicate_examples(train))
            if features.repeats_vectors
            else train
        )
        model = train_svm(train)
        metrics = model.transform(featurized[features].filter(TEST)).agg(
            *binary_confusion_counts(), weighted_f1(2)
        )
        return (features.name, balanced, *metrics.first())

    rows = fit_in_parallel(
        evaluate_trial,
        product(candidates, (False, True)),
        examples.sparkSession,
        sum(class_counts),
    )
    schema = "features string, balanced boolean, tp long, fp long, fn long, tn long, f1_score double"
    return create_small_df(examples.sparkSession, rows, schema)


def learning_curve(
    examples: DataFrame,
    percentages: Sequence[int] = (10, 25, 50, 100),
    features: FeatureSpec = TfidfFeatures(),
) -> DataFrame:
    """Compute train and test F1 for models fitted on nested samples of the train split."""
    prepared = materialize(features.prepare(examples))
    n_examples = prepared.filter(TRAIN).count()

    def evaluate_sample(percentage: int) -> tuple:
        train = prepared.filter(TRAIN).filter(in_sample(percentage / 100))
        require_all_classes(count_rows_per_class(train))
        featurizer = features.fit(train)
        model = train_svm(featurizer.transform(train))
        (n_train, train_f1), (n_test, test_f1) = (
            model.transform(featurizer.transform(df))
            .agg(F.count("*"), weighted_f1(2))
            .first()
            for df in (train, prepared.filter(TEST))
        )
        return percentage, n_train, n_test, train_f1, test_f1

    rows = fit_in_parallel(
        evaluate_sample, percentages, examples.sparkSession, n_examples
    )
    schema = "train_pct int, n_train long, n_test long, train_f1 double, test_f1 double"
    return create_small_df(examples.sparkSession, rows, schema)


def validate_out_of_time(
    examples: DataFrame, features: FeatureSpec = TfidfFeatures()
) -> DataFrame:
    """For each ``year`` in the ``(year, label, tokens)`` rows, evaluate a model fitted on all earlier years.

    A year is skipped unless the earlier years contain both labels.
    """
    prepared = materialize(features.prepare(examples))
    counts = prepared.groupBy("year", "label").count().collect()
    n_examples = sum(row["count"] for row in counts)
    years = sorted({row.year for row in counts})
    test_years = [
        year
        for year in years
        if {row.label for row in counts if row.year < year} == {0, 1}
    ]

    def evaluate_year(year: int) -> tuple:
        train = prepared.filter(F.col("year") < year)
        featurizer = features.fit(train)
        model = train_svm(featurizer.transform(train))
        predictions = model.transform(
            featurizer.transform(prepared.filter(F.col("year") == year))
        )
        tp, fp, fn, tn, f1 = predictions.agg(
            *binary_confusion_counts(), weighted_f1(2)
        ).first()
        return (
            year,
            sum(row["count"] for row in counts if row.year < year),
            tp + fn,
            fp + tn,
            tp,
            tn,
            f1,
        )

    rows = fit_in_parallel(evaluate_year, test_years, examples.sparkSession, n_examples)
    schema = "test_year int, n_train long, n_positive long, n_negative long, tp long, tn long, f1_score double"
    return create_small_df(examples.sparkSession, rows, schema)


def compare_with_frozen(
    examples: DataFrame, n_folds: int = 3, features: FeatureSpec = TfidfFeatures()
) -> DataFrame:
    """Compare a trained SVM with the ``frozen`` predictions in ``(review_id, label, tokens, frozen)`` rows.

    The ``trained`` model makes out-of-fold predictions after fitting on the undersampled remaining folds, so both
    models are evaluated on unseen rows. ``only_right`` counts the rows that only the given model predicts correctly.
    """
    prepared = store(
        features.prepare(examples).withColumn("fold", fold_number(n_folds)),
        "folds",
        ["fold"],
    )

    def predict_fold(fold: int) -> DataFrame:
        train = prepared.filter(F.col("fold") != fold)
        balanced = train.filter(in_balanced_sample(count_rows_per_class(train)))
        featurizer = features.fit(train)
        model = train_svm(featurizer.transform(balanced))
        return model.transform(
            featurizer.transform(prepared.filter(F.col("fold") == fold))
        )

    fold_predictions = fit_in_parallel(
        predict_fold, range(n_folds), examples.sparkSession, prepared.count()
    )
    predictions = reduce(DataFrame.union, fold_predictions).selectExpr(
        "label",
        "stack(2, 'trained', prediction, frozen, 'frozen', frozen, prediction) AS (model, prediction, rival)",
    )
    return predictions.groupBy("model").agg(
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(label = 0) AS n_negative"),
        *binary_confusion_counts(),
        weighted_f1(2).alias("f1_score"),
        F.expr("count_if(prediction = label AND rival != label) AS only_right"),
    )
