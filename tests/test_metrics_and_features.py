"""Test metrics and features against MLlib and hand-computed values."""

import math

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import CountVectorizer

from plaudit.functions.metrics import weighted_f1
from plaudit.models.text_features import CountFeatures, ReviewTokenizer, TfidfFeatures
from plaudit.operators import evaluation, features, profiling
from plaudit.operators.terms import top_terms
from plaudit.sources.reports import create_small_df
from tests.comparison import to_sorted_tuples


def documents(spark, *texts):
    return create_small_df(
        spark, enumerate(text.split() for text in texts), "id int, tokens array<string>"
    )


def test_weighted_f1_matches_hand_computed_value(spark):
    df = create_small_df(
        spark, zip([0, 0, 1, 1, 1], [0, 1, 1, 1, 1]), "label int, prediction int"
    )
    assert df.agg(weighted_f1(2)).first()[0] == pytest.approx(0.4 * 2 / 3 + 0.6 * 6 / 7)


def test_weighted_f1_matches_mllib_on_raw_and_aggregated_rows(spark):
    df = spark.range(500).selectExpr(
        "id % 7 % 3D AS label", "id % 5 % 2D AS prediction"
    )
    expected = pytest.approx(
        MulticlassClassificationEvaluator(metricName="f1").evaluate(df)
    )
    assert df.agg(weighted_f1()).first()[0] == expected
    counts_df = (
        df.groupBy("label", "prediction")
        .count()
        .selectExpr("*", "count * 10000000000 AS huge")
    )
    assert counts_df.agg(weighted_f1(weight="huge")).first()[0] == expected


def test_auc_matches_mllib_across_range_partitions_and_ties(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr(
        "CAST(if(id % 3 = 0, 0, id % 101 - 50) AS double) AS margin",
        "CAST(id % 101 + id % 67 > 80 AS int) AS label",
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="margin", numBins=0
    ).evaluate(df)
    assert evaluation.ranking_metrics(df).first().auc == pytest.approx(expected)


def test_ranking_metrics_match_hand_computed_values_and_handle_single_class(spark):
    df = create_small_df(
        spark, [(3.0, 1), (2.0, 0), (2.0, 1), (1.0, 0)], "margin double, label int"
    )
    assert evaluation.ranking_metrics(df).first() == pytest.approx(
        (2, 2, 3.5 / 4, (1 + 2 / 3) / 2)
    )
    assert evaluation.ranking_metrics(df.filter("label = 1")).first() == (
        2,
        0,
        None,
        None,
    )


def test_null_key_counts_as_one_distinct_key(spark):
    assert profiling.profile(
        create_small_df(spark, [("a",), ("a",), (None,)], "business_id string")
    ).first() == (3, 2)


def test_vocabulary_is_sorted_by_frequency_then_alphabetically(spark):
    df = documents(spark, "x x x x x y", "y", "y z")
    assert (
        top_terms(df, 2)
        == CountVectorizer(inputCol="tokens", vocabSize=2).fit(df).vocabulary
        == ["x", "y"]
    )
    assert top_terms(documents(spark, "b c a", "c"), 10) == ["c", "a", "b"]


def test_count_vectors_keep_zeros(spark):
    df = documents(spark, "y x y z", "")
    assert [row.counts for row in features.count_vectors(df, ["x", "y"]).collect()] == [
        [1, 2],
        [0, 0],
    ]
    assert [row.counts for row in features.count_vectors(df, []).collect()] == [[], []]


@pytest.mark.parametrize(
    "kind, total", [(CountFeatures(1), 2), (TfidfFeatures(), 3 * math.log(3 / 2))]
)
def test_feature_pipelines_accept_raw_text(spark, kind, total):
    texts_df = create_small_df(spark, [("The soup's the SOUP",), ("",)], "text string")
    model = kind.pipeline(ReviewTokenizer(["the"])).fit(texts_df)
    assert [
        row.features.norm(1) for row in model.transform(texts_df).collect()
    ] == pytest.approx([total, 0])


def test_idf_tables_match_pipeline_stage(spark):
    df = documents(spark, "x x x x x y", "y", "y")
    hashed_df = features.hashed_tf(df, 16)
    idf_model = TfidfFeatures(16).fit(hashed_df)
    idf_rows = sorted(features.bucket_idf(hashed_df, 16).collect())
    assert [row.doc_freq for row in idf_rows] == idf_model.docFreq
    assert [row.idf for row in idf_rows] == pytest.approx(list(idf_model.idf))

    entries = to_sorted_tuples(features.tfidf_entries(df, "id", 16))
    assert sorted(weight for _, _, weight in entries) == pytest.approx(
        [0, 0, 0, 5 * math.log(2)]
    )
    expected = to_sorted_tuples(
        features.explode_sparse_vector(
            idf_model.transform(hashed_df), "id", "features", "weight"
        )
    )
    assert entries == [pytest.approx(entry) for entry in expected]
