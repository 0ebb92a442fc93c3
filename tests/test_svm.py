"""Test SVM training and tuning on small synthetic reviews whose text correlates with their star rating."""

from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from plaudit.models import solvers, svm
from plaudit.models.experiments import run_experiment, split_examples
from plaudit.models.fitting import MAX_ROWS_PER_TASK, get_fit_partition_count
from plaudit.models.term_weights import predict_from_weights
from plaudit.models.text_features import CountFeatures, ReviewTokenizer, TfidfFeatures
from plaudit.operators.cleaning import prepare_training_reviews
from plaudit.operators.sampling import EmptyClassError, fold_number
from plaudit.sources.reports import create_small_df
from tests.made_up import to_dataframe, generate_training_reviews

MINIMAL_SEARCH = svm.Search(reg_params=[0.01], max_iters=[5])


@pytest.fixture(scope="module")
def usable(spark):
    return prepare_training_reviews(
        to_dataframe(spark, "reviews", generate_training_reviews(600))
    )


@pytest.fixture(scope="module")
def examples(usable):
    return split_examples(usable, ReviewTokenizer())


@pytest.fixture(scope="module")
def points(spark):
    """Return examples with noisy labels and a few dozen distinct vectors, one shared by a third of the rows."""
    x = "if(id % 3 = 0, 0, id % 7)"
    y = "if(id % 3 = 0, 0, id % 5)"
    return spark.range(900, numPartitions=1).select(
        F.expr("'r' || id AS review_id"),
        F.expr(f"CAST({x} - {y} + id % 11 / 2 > 3 AS int) AS label"),
        array_to_vector(F.expr(f"array({x}, {y})")).alias("features"),
    )


def test_tuning_matches_mllib_cross_validator(points):
    search = svm.Search(reg_params=[0.01, 5.0], max_iters=[1, 200, 300], tolerance=0.01)
    tuning_result = svm.tune_svm(points, search)

    estimator = LinearSVC(tol=search.tolerance)
    grid = [
        {estimator.regParam: reg_param, estimator.maxIter: max_iter}
        for reg_param, max_iter in tuning_result.fold_f1
    ]
    evaluator = MulticlassClassificationEvaluator()
    validator = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        foldCol="fold",
        parallelism=6,
    )
    expected = validator.fit(points.withColumn("fold", fold_number())).avgMetrics

    assert [
        fmean(scores) for scores in tuning_result.fold_f1.values()
    ] == pytest.approx(expected)
    assert fmean(tuning_result.fold_f1[tuning_result.best]) == pytest.approx(
        max(expected)
    )
    assert tuning_result.best.max_iter != 300, "a tie goes to the lower limit"


def test_margins_match_mllib_model(points):
    mixed_df = VectorAssembler(
        inputCols=["features", "features"], outputCol="compact"
    ).transform(points)
    mixed_df = mixed_df.select("label", F.col("compact").alias("features"))
    expected = (
        LinearSVC(regParam=0.01, maxIter=3).fit(mixed_df).transform(mixed_df).collect()
    )
    actual = (
        svm.train_svm(mixed_df, svm.SvmParams(max_iter=3)).transform(mixed_df).collect()
    )
    assert {type(row.features) for row in actual} == {DenseVector, SparseVector}
    assert [row.margin for row in actual] == pytest.approx(
        [row.rawPrediction[1] for row in expected]
    )
    assert [row.prediction for row in actual] == [row.prediction for row in expected]


def test_hinge_loss_fit_matches_mllib_on_large_multi_partition_input(spark):
    n_rows = 600_000
    x = "pmod(hash(id), 97)"
    y = "pmod(hash(id, 1), 89)"
    train_df = spark.range(n_rows, numPartitions=3).select(
        F.expr(f"CAST({x} - {y} + id % 61 > 40 AS int) AS label"),
        array_to_vector(F.expr(f"array({x}, {y})")).alias("features"),
    )
    assert get_fit_partition_count(spark, n_rows) > 1
    actual = svm.train_svm(train_df, svm.SvmParams(0.01, 8))
    expected = LinearSVC(regParam=0.01, maxIter=8).fit(train_df)
    assert [*actual.weights, actual.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], rel=1e-6
    )


def test_aggregating_duplicate_examples_gives_same_model(points):
    params = svm.SvmParams(reg_param=1.0, max_iter=40)
    expected = svm.train_svm(points, params)
    actual = svm.train_svm(svm.aggregate_duplicate_examples(points), params)
    assert [*actual.weights, actual.intercept] == pytest.approx(
        [*expected.weights, expected.intercept], abs=0.005
    )


def test_weight_table_predictions_match_fitted_model(spark, usable):
    tokenized_df = ReviewTokenizer().transform(usable)
    vectorizer = CountFeatures(100).fit(tokenized_df)
    model = svm.train_svm(vectorizer.transform(tokenized_df), svm.SvmParams(max_iter=5))
    weights_df = create_small_df(
        spark, zip(vectorizer.vocabulary, model.weights), "term string, weight double"
    )

    predictions_df = predict_from_weights(
        usable, weights_df, to_dataframe(spark, "stop_words", []), model.intercept
    )
    expected = [
        row.margin
        for row in model.transform(vectorizer.transform(tokenized_df)).collect()
    ]
    assert [row.margin for row in predictions_df.collect()] == pytest.approx(expected)


@pytest.mark.parametrize("solver", solvers.SOLVERS.values())
def test_model_learns_true_labels_but_not_random_labels(examples, solver):
    search = replace(MINIMAL_SEARCH, solver=solver)
    assert (
        run_experiment(examples, TfidfFeatures(), True, search).evaluate()["test"].f1
        > 0.95
    )
    random_labels_df = examples.withColumn("label", F.expr("pmod(hash(review_id), 2)"))
    assert (
        run_experiment(random_labels_df, TfidfFeatures(), True, search)
        .evaluate()["test"]
        .f1
        < 0.65
    )


def test_held_out_rows_do_not_leak_into_features(examples):
    leaky_df = examples.withColumn(
        "tokens", F.expr("if(split = 'train', tokens, array_repeat('leak', 50))")
    )
    assert (
        "leak"
        not in run_experiment(
            leaky_df, CountFeatures(), False, MINIMAL_SEARCH
        ).featurizer.vocabulary
    )

    idf_model = run_experiment(
        leaky_df, TfidfFeatures(), True, MINIMAL_SEARCH
    ).featurizer
    train_only_model = TfidfFeatures().fit(
        TfidfFeatures().prepare(examples.filter("split = 'train'"))
    )
    assert (idf_model.numDocs, idf_model.docFreq) == (
        train_only_model.numDocs,
        train_only_model.docFreq,
    )


def test_training_raises_on_empty_class(examples, points):
    with pytest.raises(EmptyClassError, match="class 0 has no rows"):
        run_experiment(
            examples.filter("label = 1 OR split = 'test'"),
            CountFeatures(),
            False,
            MINIMAL_SEARCH,
        )
    with pytest.raises(EmptyClassError, match="class 1 has no rows"):
        svm.train_svm(points.filter("label = 0"))


def test_fit_partition_count_scales_with_row_count(spark):
    assert get_fit_partition_count(spark, 1_000) == 1
    assert (
        get_fit_partition_count(spark, MAX_ROWS_PER_TASK)
        <= spark.sparkContext.defaultParallelism
    )
    assert get_fit_partition_count(spark, 50_000 * MAX_ROWS_PER_TASK) == 50_000
